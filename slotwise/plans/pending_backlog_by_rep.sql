-- Per rep: pending orders waiting for a booking, with the oldest and newest order time.
SELECT o.rep_id, count(*) AS pending, min(o.ordered_at) AS oldest_ordered_at, max(o.ordered_at) AS newest_ordered_at
FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.ordered_at >= TIMESTAMP '2026-01-01' AND o.supervisor_id IS NOT NULL AND o.supervisor_id NOT IN (9130)
  AND NOT EXISTS (SELECT 1 FROM schedules s WHERE s.order_id = o.order_id)
GROUP BY o.rep_id
