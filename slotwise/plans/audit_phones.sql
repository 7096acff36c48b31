-- Digit count of every rep's phone and the strict (10-13) and lenient (1-13) checks.
SELECT rep_id, CAST(coalesce(length(regexp_replace(phone, '[^0-9]', '', 'g')), 0) AS INTEGER) AS digit_count,
       coalesce(phone <> '' AND length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 10 AND 13, false) AS strict_ok,
       coalesce(phone <> '' AND length(regexp_replace(phone, '[^0-9]', '', 'g')) BETWEEN 1 AND 13, false) AS lenient_ok
FROM reps
