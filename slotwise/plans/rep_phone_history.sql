-- Runs of equal phones among each rep's accepted changes.
WITH digits AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM phone_changes WHERE rep_id IN (SELECT rep_id FROM reps)),
kept AS (
  SELECT rep_id, submitted_at, arg_max(d, request_id) AS phone FROM digits WHERE length(d) BETWEEN 1 AND 13 GROUP BY 1, 2),
marked AS (SELECT *, (phone IS DISTINCT FROM lag(phone) OVER (PARTITION BY rep_id ORDER BY submitted_at))::INT AS begins FROM kept),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY rep_id ORDER BY submitted_at)::INT AS period_no FROM marked),
periods AS (SELECT rep_id, period_no, any_value(phone) AS phone, min(submitted_at) AS valid_from, count(*) AS requests FROM numbered GROUP BY 1, 2)
SELECT rep_id, period_no, phone, valid_from, lead(valid_from) OVER (PARTITION BY rep_id ORDER BY period_no) AS valid_to, requests FROM periods
