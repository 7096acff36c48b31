-- Every order with each of its schedule rows, or once with none.
SELECT o.order_id, o.rep_id, o.customer_id, o.ordered_at, o.order_state, s.order_id IS NOT NULL AS has_schedule,
       s.delivery_at, s.slot_start, s.slot_end, s.status, s.note
FROM sales_orders o LEFT JOIN schedules s ON s.order_id = o.order_id
