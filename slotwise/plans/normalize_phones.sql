-- Every rep's phone as ASCII digits, country code 55 in front of 10- and 11-digit numbers.
SELECT rep_id, phone,
       CASE WHEN phone IS NULL OR phone = '' THEN phone
            WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) IN (10, 11) THEN '55' || regexp_replace(phone, '[^0-9]', '', 'g')
            ELSE regexp_replace(phone, '[^0-9]', '', 'g') END AS phone_normalized
FROM reps
