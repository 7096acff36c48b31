-- Headline counts overall (rep_id null) and per rep; "today" is the day of the newest booking time.
WITH p AS (SELECT date_trunc('day', max(created_at)) AS d0 FROM schedules),
pairs AS (
  SELECT o.order_id, o.rep_id, s.order_id IS NOT NULL AS has_s, s.status, s.delivery_at
  FROM sales_orders o LEFT JOIN schedules s ON s.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMP '2026-01-01'
),
per AS (
  SELECT rep_id,
         count(*) FILTER (WHERE NOT has_s) AS pending,
         count(*) FILTER (WHERE status = 'CONFIRMADO') AS confirmed,
         count(*) FILTER (WHERE status = 'ENTREGUE' AND delivery_at >= (SELECT d0 FROM p)
                          AND delivery_at < (SELECT d0 FROM p) + INTERVAL 1 DAY) AS delivered_today
  FROM pairs GROUP BY rep_id
)
SELECT CAST(NULL AS BIGINT) AS rep_id,
       CAST(coalesce(sum(pending), 0) AS BIGINT) AS pending,
       CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed,
       (SELECT count(*) FROM reps WHERE terminated_on IS NULL) AS active_reps,
       CAST(coalesce(sum(delivered_today), 0) AS BIGINT) AS delivered_today
FROM per
UNION ALL
SELECT r.rep_id, coalesce(per.pending, 0), coalesce(per.confirmed, 0),
       CAST(r.terminated_on IS NULL AS BIGINT), coalesce(per.delivered_today, 0)
FROM reps r LEFT JOIN per ON per.rep_id = r.rep_id
