-- Staff logins (non-numeric actors) resolved to active credentialed employees by upper-cased nickname.
WITH l AS (SELECT DISTINCT actor AS login FROM schedule_requests WHERE actor IS NOT NULL AND regexp_matches(actor, '[^0-9]')),
m AS (
  SELECT l.login, e.employee_id, e.nickname,
         row_number() OVER (PARTITION BY l.login ORDER BY e.employee_id) AS rn
  FROM l JOIN employees e ON upper(e.nickname) = upper(l.login)
  WHERE e.has_credential AND e.employment_state = 'A'
)
SELECT login, employee_id, nickname FROM m WHERE rn = 1
