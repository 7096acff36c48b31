-- Fractional days from order to planned delivery for every dated schedule of an existing order.
SELECT s.order_id, o.ordered_at, s.delivery_at, epoch_us(s.delivery_at - o.ordered_at) / 86400000000.0 AS lead_days
FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id WHERE s.delivery_at IS NOT NULL
