-- Wrong codes counted back over ten minutes from each one, by comparing all pairs.
WITH tries AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT rep_id, ts, code_ref, NULL AS ip FROM code_events WHERE kind = 'attempt'
    UNION ALL SELECT rep_id, ts, code_ref, ip FROM code_entries)),
newest AS (
  SELECT t.id, arg_max(e.code_ref, (e.ts, e.event_id)) AS code
  FROM tries t JOIN code_events e ON e.kind = 'issue' AND e.rep_id = t.rep_id AND e.ts <= t.ts GROUP BY t.id),
wrong AS (SELECT t.* FROM tries t LEFT JOIN newest n USING (id) WHERE n.code IS DISTINCT FROM t.code_ref OR n.code IS NULL),
subjects AS (
  SELECT id, ts, 'rep' AS subject_kind, rep_id::VARCHAR AS subject FROM wrong
  UNION ALL SELECT id, ts, 'address', ip FROM wrong WHERE ip IS NOT NULL),
tallies AS (
  SELECT a.subject_kind, a.subject, a.ts, a.id, count(*) AS tally
  FROM subjects a JOIN subjects b
    ON a.subject_kind = b.subject_kind AND a.subject = b.subject AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 10 MINUTE
  GROUP BY ALL)
SELECT subject_kind, subject, ts::DATE AS day, count(*) AS wrong_attempts, max(tally) AS peak, min(ts) FILTER (tally > 3) AS first_alert_at
FROM tallies GROUP BY ALL HAVING max(tally) > 3
