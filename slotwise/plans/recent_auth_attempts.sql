-- The 50 most recent login attempts, numbered from the oldest of them.
WITH n AS (SELECT * FROM auth_attempts ORDER BY ts DESC, event_id DESC LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY ts, event_id) AS INTEGER) AS seq, event_id, ts, rep_id, rep_name, phone,
       success, details, ip
FROM n
