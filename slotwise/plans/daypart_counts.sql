-- Bookings of the last 30 days (from the newest booking time) by part of day of the slot start.
WITH p AS (SELECT max(created_at) AS as_of FROM schedules)
SELECT CASE WHEN hour(s.slot_start) BETWEEN 6 AND 11 THEN 'Manhã (6h-12h)'
            WHEN hour(s.slot_start) BETWEEN 12 AND 17 THEN 'Tarde (12h-18h)'
            WHEN hour(s.slot_start) BETWEEN 18 AND 23 THEN 'Noite (18h-24h)'
            ELSE 'Madrugada (0h-6h)' END AS daypart,
       count(*) AS schedules
FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
WHERE s.slot_start IS NOT NULL AND s.delivery_at >= (SELECT as_of FROM p) - INTERVAL 30 DAY
  AND o.ordered_at >= TIMESTAMP '2026-01-01'
GROUP BY 1
