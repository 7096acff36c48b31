-- Waiting orders with the first and last delivery day their rep may choose.
WITH today AS (SELECT max(created_at)::DATE AS day FROM schedules),
waiting AS (
  SELECT o.*, CASE WHEN order_state = 'F' AND invoiced_at IS NOT NULL THEN invoiced_at ELSE ordered_at END::DATE AS base
  FROM sales_orders o JOIN customers USING (customer_id)
  WHERE ordered_at >= TIMESTAMP '2026-01-01' AND supervisor_id <> 9130
    AND NOT EXISTS (SELECT 1 FROM schedules s WHERE s.order_id = o.order_id))
SELECT order_id, rep_id, customer_id, ordered_at::DATE + 1 AS first_day,
       CASE WHEN customer_id <> 120502 THEN base + 6 END AS last_day,
       (CASE WHEN customer_id <> 120502 THEN base + 6 END - today.day)::INT AS days_left
FROM waiting, today
