-- Last time-stamped delivered-type event per (load, order) pair.
SELECT load_ref, order_ref, max(registered_at) AS delivered_at
FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY load_ref, order_ref
