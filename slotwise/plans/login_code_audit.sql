-- Login-code attempts judged in (ts, event_id) order against each rep's latest issued code.
WITH e AS (
  SELECT *, count(*) FILTER (WHERE kind = 'issue') OVER (PARTITION BY rep_id ORDER BY ts, event_id
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg
  FROM code_events
), s AS (
  SELECT e.*, first_value(CASE WHEN kind = 'issue' THEN ts END) OVER w AS i_ts,
         first_value(CASE WHEN kind = 'issue' THEN code_ref END) OVER w AS i_code
  FROM e WINDOW w AS (PARTITION BY rep_id, seg ORDER BY ts, event_id)
), a AS (
  SELECT *, seg > 0 AND epoch_us(ts - i_ts) > 300000000 AS expired, seg > 0 AND code_ref = i_code AS hit
  FROM s WHERE kind = 'attempt'
), b AS (
  SELECT *, count(*) FILTER (WHERE expired OR hit) OVER (PARTITION BY rep_id, seg ORDER BY ts, event_id
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
  FROM a
)
SELECT event_id, rep_id, ts,
       CASE WHEN seg = 0 OR ended > 0 THEN 'no_code' WHEN expired THEN 'expired' WHEN hit THEN 'accepted'
            ELSE 'mismatch' END AS outcome
FROM b
