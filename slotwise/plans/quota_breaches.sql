-- Clock-aligned windows per (ip, route, quota) whose request count exceeds the quota.
WITH q AS (
  SELECT * FROM (VALUES ('login', 5, 15), ('login_rca', 3, 10), ('api_kpis', 30, 1), ('api_graficos', 20, 1),
                        ('agendamento', 10, 1), ('agendamento_massa', 5, 1)) t(route, lim, mins)
), d AS (SELECT * FROM (VALUES (50, 60), (200, 1440)) t(lim, mins)),
tagged AS (
  SELECT l.ip, l.route, q.lim, q.mins, l.ts FROM request_log l JOIN q ON q.route = l.route
  UNION ALL
  SELECT l.ip, l.route, d.lim, d.mins, l.ts FROM request_log l CROSS JOIN d
  WHERE l.route NOT IN (SELECT route FROM q)
), w AS (
  SELECT ip, route, lim, mins,
         date_trunc('day', ts) + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / mins) * mins AS BIGINT)) AS window_start
  FROM tagged
)
SELECT ip, route, CAST(lim AS INTEGER) AS limit_per_window, CAST(mins AS INTEGER) AS window_minutes, window_start,
       count(*) AS requests, count(*) - lim AS excess
FROM w GROUP BY ip, route, lim, mins, window_start HAVING count(*) > lim
