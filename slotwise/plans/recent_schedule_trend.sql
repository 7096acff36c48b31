-- Dated schedules per month of the copied order date, since six calendar months before the newest booking time.
WITH p AS (SELECT max(created_at) AS as_of FROM schedules),
b AS (
  SELECT CASE WHEN CAST(as_of AS DATE) = last_day(as_of)
              THEN CAST(last_day(as_of - INTERVAL 6 MONTH) AS TIMESTAMP) + (as_of - date_trunc('day', as_of))
              ELSE as_of - INTERVAL 6 MONTH END AS start_at
  FROM p
)
SELECT strftime(order_date_copy, '%Y-%m') AS month_key, upper(strftime(min(order_date_copy), '%b/%Y')) AS month_label,
       count(*) AS schedules
FROM schedules WHERE delivery_at IS NOT NULL AND order_date_copy >= (SELECT start_at FROM b)
GROUP BY 1
