-- Per rep since the cutoff: orders, scheduled, pending, delivered per tracking, delivered percent.
WITH d AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY 1, 2
), f AS (SELECT order_id, bool_or(delivery_at IS NOT NULL) AS any_dated FROM schedules GROUP BY 1),
o AS (
  SELECT o.rep_id, f.any_dated, d.delivered_at
  FROM sales_orders o LEFT JOIN f ON f.order_id = o.order_id
  LEFT JOIN d ON d.order_ref = CAST(o.order_id AS VARCHAR) AND d.load_ref = CAST(o.load_id AS VARCHAR)
  WHERE o.ordered_at >= TIMESTAMP '2026-01-01'
), a AS (
  SELECT rep_id, count(*) AS orders, count(*) FILTER (WHERE any_dated) AS scheduled_orders,
         count(*) FILTER (WHERE any_dated IS NULL) AS pending_orders,
         count(*) FILTER (WHERE any_dated AND delivered_at IS NOT NULL) AS delivered_orders
  FROM o GROUP BY rep_id
)
SELECT *, CASE WHEN scheduled_orders = 0 THEN NULL
               ELSE CAST(round(CAST(delivered_orders * 100 AS DECIMAL(38, 0)) / scheduled_orders, 1) AS DOUBLE) END AS delivered_pct
FROM a
