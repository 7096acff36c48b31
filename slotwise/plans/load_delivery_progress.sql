-- Per truck load: orders, tracked, delivered, first and last matched event time.
WITH p AS (
  SELECT load_ref, order_ref, min(registered_at) AS first_at, max(registered_at) AS last_at,
         max(CASE WHEN event_type = 7 THEN registered_at END) AS delivered_at
  FROM tracking_events GROUP BY 1, 2
)
SELECT o.load_id, count(*) AS orders, count(p.order_ref) AS tracked_orders, count(p.delivered_at) AS delivered_orders,
       min(p.first_at) AS first_event_at, max(p.last_at) AS last_event_at
FROM sales_orders o LEFT JOIN p ON p.order_ref = CAST(o.order_id AS VARCHAR) AND p.load_ref = CAST(o.load_id AS VARCHAR)
WHERE o.load_id IS NOT NULL GROUP BY o.load_id
