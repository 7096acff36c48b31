-- Schedule rows per order since the cutoff, as a percent.
WITH o AS (SELECT order_id FROM sales_orders WHERE ordered_at >= TIMESTAMP '2026-01-01'),
n AS (SELECT count(*) AS orders FROM o),
s AS (SELECT count(*) AS scheduled FROM schedules JOIN o USING (order_id))
SELECT orders, scheduled,
       CASE WHEN orders = 0 THEN 0.0
            ELSE CAST(round(CAST(scheduled * 100 AS DECIMAL(38, 0)) / orders, 1) AS DOUBLE) END AS conversion_pct
FROM n, s
