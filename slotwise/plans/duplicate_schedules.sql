-- Orders with two or more schedule rows.
WITH d AS (SELECT *, count(*) AS n FROM schedules GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) = 1 AS exact_repeats_only,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       count(DISTINCT CAST(delivery_at AS DATE)) AS distinct_delivery_days
FROM d GROUP BY order_id HAVING sum(n) >= 2
