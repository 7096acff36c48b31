-- Per rep: login attempts, successes, failures, first attempt, last success, distinct addresses.
SELECT rep_id, count(*) AS attempts, count(*) FILTER (WHERE success) AS successes,
       count(*) FILTER (WHERE NOT coalesce(success, false)) AS failures, min(ts) AS first_attempt_at,
       max(ts) FILTER (WHERE success) AS last_success_at, count(DISTINCT ip) AS distinct_ips
FROM auth_attempts WHERE rep_id IS NOT NULL GROUP BY rep_id
