-- Bookings planned before the day of the newest booking time, not delivered by status or tracking.
WITH p AS (SELECT CAST(max(created_at) AS DATE) AS today FROM schedules),
d AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT load_ref, order_ref, description,
         row_number() OVER (PARTITION BY load_ref, order_ref ORDER BY registered_at DESC NULLS FIRST, event_id DESC) AS rn
  FROM tracking_events
)
SELECT s.order_id, o.rep_id, o.customer_id, s.delivery_at,
       CAST(date_diff('day', CAST(s.delivery_at AS DATE), (SELECT today FROM p)) AS INTEGER) AS days_overdue,
       l.description AS latest_description
FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
LEFT JOIN d ON d.order_ref = CAST(o.order_id AS VARCHAR) AND d.load_ref = CAST(o.load_id AS VARCHAR)
LEFT JOIN r l ON l.rn = 1 AND l.order_ref = CAST(o.order_id AS VARCHAR) AND l.load_ref = CAST(o.load_id AS VARCHAR)
WHERE s.delivery_at IS NOT NULL AND s.delivery_at < CAST((SELECT today FROM p) AS TIMESTAMP)
  AND s.status IS DISTINCT FROM 'ENTREGUE' AND d.delivered_at IS NULL
