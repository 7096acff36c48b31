-- Hours from a load's first loaded event to each delivery, and the delivery's place on the route.
WITH loaded AS (SELECT load_ref, min(registered_at) AS loaded_at FROM tracking_events WHERE event_type = 1 GROUP BY 1),
delivered AS (
  SELECT load_ref, order_ref, max(registered_at) AS delivered_at
  FROM tracking_events WHERE event_type = 7 AND registered_at IS NOT NULL GROUP BY 1, 2),
timed AS (
  SELECT d.load_ref, order_ref, loaded_at, delivered_at, datediff('microsecond', loaded_at, delivered_at) / 3600000000.0::DOUBLE AS hours
  FROM delivered d LEFT JOIN loaded l ON l.load_ref = d.load_ref)
SELECT load_ref, order_ref, loaded_at, delivered_at, hours AS hours_to_delivery,
       rank() OVER (PARTITION BY load_ref ORDER BY delivered_at)::INT AS stop_no, max(hours) OVER (PARTITION BY load_ref) AS load_hours
FROM timed
