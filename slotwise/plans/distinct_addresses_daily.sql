-- Requests and distinct client addresses per day and route.
SELECT CAST(ts AS DATE) AS day, route, count(*) AS requests, count(DISTINCT ip) AS approx_ips
FROM request_log GROUP BY 1, 2
