-- First page of 25 of the pending-orders listing, newest first, with totals.
WITH l AS (
  SELECT o.rep_order_id, o.order_id, o.customer_id, c.customer_name, o.ordered_at, o.invoice_no, o.load_id
  FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.ordered_at >= TIMESTAMP '2026-01-01' AND o.supervisor_id IS NOT NULL AND o.supervisor_id NOT IN (9130)
    AND NOT EXISTS (SELECT 1 FROM schedules s WHERE s.order_id = o.order_id)
), r AS (
  SELECT row_number() OVER (ORDER BY ordered_at DESC, order_id DESC) AS row_no, *, count(*) OVER () AS total_rows FROM l
)
SELECT row_no, rep_order_id, order_id, customer_id, customer_name, ordered_at, invoice_no, load_id, total_rows,
       CAST(greatest(1, ceil(total_rows / 25.0)) AS BIGINT) AS total_pages
FROM r WHERE row_no <= 25
