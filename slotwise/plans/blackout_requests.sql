-- Create requests submitted in [17:20, 20:00), admins included.
SELECT DISTINCT request_id, kind, submitted_at, is_admin FROM schedule_requests
WHERE kind IN ('create', 'bulk_create') AND hour(submitted_at) * 60 + minute(submitted_at) BETWEEN 1040 AND 1199
