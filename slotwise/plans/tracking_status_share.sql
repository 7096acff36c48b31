-- Dated schedules since the cutoff by the text of their newest matching tracking event.
WITH ranked AS (
  SELECT load_ref, order_ref, description,
         row_number() OVER (PARTITION BY load_ref, order_ref ORDER BY registered_at DESC NULLS FIRST, event_id DESC) AS rn
  FROM tracking_events
), latest AS (SELECT * FROM ranked WHERE rn = 1),
c AS (
  SELECT CASE WHEN l.description LIKE '%ENTREGUE%' THEN 'Entregue' WHEN l.description IS NOT NULL THEN 'Em Trânsito'
              ELSE 'Aguardando' END AS status_class, count(*) AS schedules
  FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id
  LEFT JOIN latest l ON l.order_ref = CAST(o.order_id AS VARCHAR) AND l.load_ref = CAST(o.load_id AS VARCHAR)
  WHERE s.delivery_at IS NOT NULL AND o.ordered_at >= TIMESTAMP '2026-01-01'
  GROUP BY 1
)
SELECT status_class, schedules, 100.0 * schedules / sum(schedules) OVER () AS percent FROM c
