-- Per customer of any order: orders, scheduled, delivered per tracking, last delivery time.
WITH d AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY 1, 2
), f AS (SELECT order_id, bool_or(delivery_at IS NOT NULL) AS any_dated FROM schedules GROUP BY 1),
a AS (
  SELECT o.customer_id, count(*) AS orders, count(*) FILTER (WHERE f.any_dated) AS scheduled_orders,
         count(d.delivered_at) AS delivered_orders, max(d.delivered_at) AS last_delivered_at
  FROM sales_orders o LEFT JOIN f ON f.order_id = o.order_id
  LEFT JOIN d ON d.order_ref = CAST(o.order_id AS VARCHAR) AND d.load_ref = CAST(o.load_id AS VARCHAR)
  GROUP BY o.customer_id
)
SELECT a.customer_id, c.customer_name, a.orders, a.scheduled_orders, a.delivered_orders, a.last_delivered_at
FROM a LEFT JOIN customers c ON c.customer_id = a.customer_id
