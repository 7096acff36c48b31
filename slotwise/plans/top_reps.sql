-- The ten rep names with most dated schedules since the cutoff.
WITH c AS (
  SELECT r.rep_name, count(*) AS schedules
  FROM schedules s JOIN sales_orders o ON o.order_id = s.order_id JOIN reps r ON r.rep_id = o.rep_id
  WHERE s.delivery_at IS NOT NULL AND o.ordered_at >= TIMESTAMP '2026-01-01'
  GROUP BY r.rep_name
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY schedules DESC, rep_name COLLATE "binary" ASC) AS INTEGER) AS rank_no,
         rep_name, schedules FROM c
)
SELECT * FROM ranked WHERE rank_no <= 10
