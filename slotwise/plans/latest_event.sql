-- Newest event per (load, order) pair: null time first, then later time, then higher id.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY load_ref, order_ref ORDER BY registered_at DESC NULLS FIRST, event_id DESC) AS rn
  FROM tracking_events
)
SELECT load_ref, order_ref, event_id, event_type, description, registered_at FROM r WHERE rn = 1
