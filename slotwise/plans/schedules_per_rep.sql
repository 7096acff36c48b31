-- Dated schedules since the cutoff per exact rep name.
SELECT r.rep_name, count(*) AS schedules
FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id JOIN reps r ON r.rep_id = o.rep_id
WHERE s.delivery_at IS NOT NULL AND o.ordered_at >= TIMESTAMP '2026-01-01'
GROUP BY r.rep_name
