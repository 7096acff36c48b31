-- Orders per calendar day since the cutoff.
SELECT CAST(ordered_at AS DATE) AS day, strftime(CAST(ordered_at AS DATE), '%Y-%m-%d') AS day_key, count(*) AS orders
FROM sales_orders WHERE ordered_at >= TIMESTAMP '2026-01-01' GROUP BY 1, 2
