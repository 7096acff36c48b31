-- Per seven-day week label since the cutoff: pairs, dated pairs and the percent.
WITH w AS (
  SELECT 'Semana ' || lpad(CAST(CAST(floor((dayofyear(o.ordered_at) - 1) / 7) + 1 AS INTEGER) AS VARCHAR), 2, '0') AS week_label,
         s.delivery_at
  FROM sales_orders o LEFT JOIN schedules s ON s.order_id = o.order_id
  WHERE o.ordered_at >= TIMESTAMP '2026-01-01'
)
SELECT week_label, count(*) AS orders, count(delivery_at) AS scheduled,
       CAST(round(CAST(count(delivery_at) * 100 AS DECIMAL(38, 0)) / count(*), 1) AS DOUBLE) AS rate_pct
FROM w GROUP BY 1
