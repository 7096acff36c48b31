-- Bookings per planned day and slot start hour, with distinct orders.
SELECT CAST(delivery_at AS DATE) AS day, hour(slot_start) AS slot_hour, count(*) AS bookings,
       count(DISTINCT order_id) AS orders
FROM schedules WHERE delivery_at IS NOT NULL AND slot_start IS NOT NULL GROUP BY 1, 2
