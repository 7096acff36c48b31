-- Slots with their bookings and the capacity of all crews valid on the planned day.
WITH slots AS (
  SELECT delivery_at::DATE AS planned_day, hour(slot_start)::INT AS slot_hour, count(*) AS bookings, count(DISTINCT order_id) AS orders
  FROM schedules WHERE delivery_at IS NOT NULL AND slot_start IS NOT NULL GROUP BY 1, 2),
able AS (
  SELECT planned_day, s.slot_hour, bookings, orders, coalesce(sum(c.max_orders), 0)::BIGINT AS capacity
  FROM slots s LEFT JOIN slot_capacity c
    ON c.slot_hour = s.slot_hour AND c.valid_from <= planned_day AND (c.valid_to IS NULL OR c.valid_to >= planned_day)
  GROUP BY ALL)
SELECT planned_day, slot_hour, bookings, orders, capacity, capacity - orders AS free_orders, orders > capacity AS overbooked FROM able
