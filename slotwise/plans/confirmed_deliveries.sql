-- Booked deliveries with a planned date, their order, customer, slot labels and tracking status.
WITH delivered AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 GROUP BY load_ref, order_ref
), ranked AS (
  SELECT load_ref, order_ref, description,
         row_number() OVER (PARTITION BY load_ref, order_ref
                            ORDER BY registered_at DESC NULLS FIRST, event_id DESC) AS rn
  FROM tracking_events
), latest AS (SELECT load_ref, order_ref, description FROM ranked WHERE rn = 1)
SELECT o.rep_order_id, o.order_id, c.customer_name, o.ordered_at, o.invoice_no, o.load_id,
       s.delivery_at, s.note,
       coalesce(strftime(s.slot_start, '%H:%M'), '') || 'h' AS slot_start_label,
       coalesce(strftime(s.slot_end, '%H:%M'), '') || 'h' AS slot_end_label,
       CASE WHEN d.delivered_at IS NOT NULL THEN 'ENTREGUE' ELSE l.description END AS delivery_status
FROM schedules s
JOIN sales_orders o ON o.order_id = s.order_id
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN delivered d ON d.order_ref = CAST(o.order_id AS VARCHAR) AND d.load_ref = CAST(o.load_id AS VARCHAR)
LEFT JOIN latest l ON l.order_ref = CAST(o.order_id AS VARCHAR) AND l.load_ref = CAST(o.load_id AS VARCHAR)
WHERE s.delivery_at IS NOT NULL
