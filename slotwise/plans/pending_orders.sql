-- Unscheduled orders since the cutoff with a known customer and an allowed supervisor.
SELECT o.rep_order_id, o.order_id, o.customer_id, c.customer_name, o.ordered_at, o.invoice_no, o.load_id
FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.ordered_at >= TIMESTAMP '2026-01-01' AND o.supervisor_id IS NOT NULL AND o.supervisor_id NOT IN (9130)
  AND NOT EXISTS (SELECT 1 FROM schedules s WHERE s.order_id = o.order_id)
