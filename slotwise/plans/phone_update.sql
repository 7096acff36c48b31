-- Verdict of every phone change request under the lenient rule.
WITH d AS (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM phone_changes)
SELECT request_id, rep_id,
       CASE WHEN phone IS NULL OR phone = '' THEN 'missing' WHEN digits = '' THEN 'no_digits'
            WHEN length(digits) > 13 THEN 'too_long' ELSE 'accepted' END AS reason,
       CASE WHEN phone IS NULL OR phone = '' OR digits = '' OR length(digits) > 13 THEN NULL ELSE digits END AS stored_phone,
       rep_id IN (SELECT rep_id FROM reps) AS matched
FROM d
