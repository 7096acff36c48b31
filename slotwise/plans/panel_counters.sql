-- Bookings planned today and up to today + 7 days at midnight, for allowed supervisors.
WITH p AS (SELECT date_trunc('day', max(created_at)) AS d0 FROM schedules),
rows_ AS (
  SELECT o.rep_id, s.delivery_at
  FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
  WHERE o.ordered_at >= TIMESTAMP '2026-01-01' AND o.supervisor_id IS NOT NULL AND o.supervisor_id NOT IN (9130)
),
per AS (
  SELECT rep_id,
         count(*) FILTER (WHERE delivery_at >= (SELECT d0 FROM p) AND delivery_at < (SELECT d0 FROM p) + INTERVAL 1 DAY) AS t,
         count(*) FILTER (WHERE delivery_at >= (SELECT d0 FROM p) AND delivery_at <= (SELECT d0 FROM p) + INTERVAL 7 DAY) AS n
  FROM rows_ GROUP BY rep_id
)
SELECT CAST(NULL AS BIGINT) AS rep_id, CAST(coalesce(sum(t), 0) AS BIGINT) AS scheduled_today,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS scheduled_next_days FROM per
UNION ALL
SELECT r.rep_id, coalesce(per.t, 0), coalesce(per.n, 0) FROM reps r LEFT JOIN per ON per.rep_id = r.rep_id
