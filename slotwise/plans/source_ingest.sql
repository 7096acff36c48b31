-- Rows read, distinct rows written and exact repeats dropped, per raw table.
WITH c AS (
SELECT 'sales_orders' AS table_name, (SELECT count(*) FROM sales_orders) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS rows_written
  UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_written
  UNION ALL
SELECT 'reps' AS table_name, (SELECT count(*) FROM reps) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM reps)) AS rows_written
  UNION ALL
SELECT 'employees' AS table_name, (SELECT count(*) FROM employees) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM employees)) AS rows_written
  UNION ALL
SELECT 'schedules' AS table_name, (SELECT count(*) FROM schedules) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM schedules)) AS rows_written
  UNION ALL
SELECT 'tracking_events' AS table_name, (SELECT count(*) FROM tracking_events) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tracking_events)) AS rows_written
  UNION ALL
SELECT 'schedule_requests' AS table_name, (SELECT count(*) FROM schedule_requests) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM schedule_requests)) AS rows_written
  UNION ALL
SELECT 'request_log' AS table_name, (SELECT count(*) FROM request_log) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM request_log)) AS rows_written
  UNION ALL
SELECT 'code_events' AS table_name, (SELECT count(*) FROM code_events) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM code_events)) AS rows_written
  UNION ALL
SELECT 'auth_attempts' AS table_name, (SELECT count(*) FROM auth_attempts) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM auth_attempts)) AS rows_written
  UNION ALL
SELECT 'phone_changes' AS table_name, (SELECT count(*) FROM phone_changes) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_changes)) AS rows_written
  UNION ALL
SELECT 'code_entries' AS table_name, (SELECT count(*) FROM code_entries) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM code_entries)) AS rows_written
  UNION ALL
SELECT 'slot_capacity' AS table_name, (SELECT count(*) FROM slot_capacity) AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM slot_capacity)) AS rows_written
)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_repeated FROM c
