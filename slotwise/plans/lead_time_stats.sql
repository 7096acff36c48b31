-- Mean and sample deviation of order-to-delivery days since the cutoff, rounded half up; 0 when undefined.
WITH d AS (
  SELECT epoch_us(s.delivery_at - o.ordered_at) / 86400000000.0 AS days
  FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
  WHERE s.delivery_at IS NOT NULL AND o.ordered_at >= TIMESTAMP '2026-01-01'
)
SELECT count(*) AS schedules_counted,
       coalesce(CAST(round(CAST(avg(days) AS DECIMAL(38, 18)), 1) AS DOUBLE), 0.0) AS avg_lead_days,
       coalesce(CAST(round(CAST(stddev_samp(days) AS DECIMAL(38, 18)), 1) AS DOUBLE), 0.0) AS stddev_lead_days
FROM d
