-- Requests per submission day and kind that waited in the offline queue, and their wait in seconds.
WITH q AS (
  SELECT DISTINCT request_id, kind, submitted_at, epoch_us(submitted_at - queued_at) / 1000000.0 AS wait
  FROM schedule_requests WHERE queued_at IS NOT NULL
)
SELECT CAST(submitted_at AS DATE) AS day, kind, count(*) AS queued_requests,
       round(avg(wait), 1) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM q GROUP BY 1, 2
