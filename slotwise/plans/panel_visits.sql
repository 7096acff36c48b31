-- Visits: a request more than 30 minutes after the one before it begins a new one.
WITH paused AS (
  SELECT *, coalesce(ts - lag(ts) OVER who > INTERVAL 30 MINUTE, true)::INT AS begins
  FROM request_log WINDOW who AS (PARTITION BY ip, rep_id ORDER BY ts, event_id)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ip, rep_id ORDER BY ts, event_id) AS visit FROM paused)
SELECT ip, rep_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (route IN ('painel', 'listar_painel')) AS panel_requests,
       count(*) FILTER (route IN ('agendamento', 'agendamento_massa')) AS booking_requests,
       min(ts) FILTER (route IN ('agendamento', 'agendamento_massa')) AS first_booking_at
FROM numbered GROUP BY ip, rep_id, visit
