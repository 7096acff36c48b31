-- For every day with new or booked orders, all orders of the scope that wait at its end.
WITH o AS (
  SELECT rep_id, ordered_at::DATE AS placed,
         (SELECT greatest(min(created_at)::DATE, ordered_at::DATE) FROM schedules s WHERE s.order_id = x.order_id HAVING count(*) > 0) AS booked,
         CASE WHEN customer_id <> 120502 THEN
           CASE WHEN order_state = 'F' AND invoiced_at IS NOT NULL THEN invoiced_at ELSE ordered_at END::DATE + 6 END AS last_day
  FROM sales_orders x WHERE ordered_at >= TIMESTAMP '2026-01-01'),
scoped AS (SELECT rep_id AS scope, * FROM o UNION ALL SELECT NULL, * FROM o),
days AS (SELECT scope, placed AS day FROM scoped UNION SELECT scope, booked FROM scoped WHERE booked IS NOT NULL)
SELECT d.scope AS rep_id, day, count(*) FILTER (placed = day) AS new_orders, count(*) FILTER (booked = day) AS booked_orders,
       count(*) FILTER (placed <= day AND (booked IS NULL OR booked > day)) AS waiting,
       count(*) FILTER (placed <= day AND (booked IS NULL OR booked > day) AND last_day < day) AS overdue
FROM days d JOIN scoped s ON d.scope IS NOT DISTINCT FROM s.scope GROUP BY ALL
