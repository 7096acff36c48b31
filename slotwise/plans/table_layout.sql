-- Month partitions (a null month counting as one) and rows of each laid-out table.
SELECT 'sales_orders' AS table_name,
       count(DISTINCT strftime(ordered_at, '%Y-%m')) + max(CASE WHEN ordered_at IS NULL THEN 1 ELSE 0 END) AS partitions,
       count(*) AS rows_written
FROM sales_orders
UNION ALL
SELECT 'schedules' AS table_name,
       count(DISTINCT strftime(delivery_at, '%Y-%m')) + max(CASE WHEN delivery_at IS NULL THEN 1 ELSE 0 END) AS partitions,
       count(*) AS rows_written
FROM schedules
UNION ALL
SELECT 'tracking_events' AS table_name,
       count(DISTINCT strftime(registered_at, '%Y-%m')) + max(CASE WHEN registered_at IS NULL THEN 1 ELSE 0 END) AS partitions,
       count(*) AS rows_written
FROM tracking_events
