-- Upserted status table, equal to the status computed from all events at once.
WITH d AS (
  SELECT load_ref, order_ref, max(registered_at) FILTER (WHERE event_type = 7) AS delivered_at
  FROM tracking_events GROUP BY 1, 2
), r AS (
  SELECT load_ref, order_ref, description,
         row_number() OVER (PARTITION BY load_ref, order_ref ORDER BY registered_at DESC NULLS FIRST, event_id DESC) AS rn
  FROM tracking_events
)
SELECT d.load_ref, d.order_ref, d.delivered_at, r.description AS latest_description,
       CASE WHEN d.delivered_at IS NOT NULL THEN 'ENTREGUE' ELSE r.description END AS delivery_status
FROM d JOIN r ON r.load_ref = d.load_ref AND r.order_ref = d.order_ref AND r.rn = 1
