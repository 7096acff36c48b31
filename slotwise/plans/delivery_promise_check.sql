-- Per planned month: dated bookings, delivered, on the planned day, early, late.
WITH d AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY 1, 2
), a AS (
  SELECT strftime(s.delivery_at, '%Y-%m') AS month_key, count(*) AS planned, count(d.delivered_at) AS delivered,
         count(*) FILTER (WHERE CAST(d.delivered_at AS DATE) = CAST(s.delivery_at AS DATE)) AS on_day,
         count(*) FILTER (WHERE CAST(d.delivered_at AS DATE) < CAST(s.delivery_at AS DATE)) AS early,
         count(*) FILTER (WHERE CAST(d.delivered_at AS DATE) > CAST(s.delivery_at AS DATE)) AS late
  FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
  LEFT JOIN d ON d.order_ref = CAST(o.order_id AS VARCHAR) AND d.load_ref = CAST(o.load_id AS VARCHAR)
  WHERE s.delivery_at IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN delivered = 0 THEN NULL
               ELSE CAST(round(CAST(on_day * 100 AS DECIMAL(38, 0)) / delivered, 1) AS DOUBLE) END AS on_day_pct
FROM a
