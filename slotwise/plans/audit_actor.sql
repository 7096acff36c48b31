-- Who made each request: rep name for non-admins, else employee nickname, else the login.
WITH q AS (SELECT DISTINCT request_id, actor, is_admin FROM schedule_requests)
SELECT q.request_id, q.actor,
       CASE WHEN q.actor IS NULL THEN NULL WHEN r.rep_id IS NOT NULL THEN r.rep_name
            WHEN e.employee_id IS NOT NULL THEN e.nickname ELSE q.actor END AS actor_name,
       CASE WHEN q.actor IS NULL THEN NULL WHEN r.rep_id IS NOT NULL THEN 'rep'
            WHEN e.employee_id IS NOT NULL THEN 'employee' ELSE 'login' END AS source
FROM q
LEFT JOIN reps r ON CAST(r.rep_id AS VARCHAR) = q.actor AND NOT q.is_admin
LEFT JOIN employees e ON CAST(e.employee_id AS VARCHAR) = q.actor AND e.nickname IS NOT NULL
