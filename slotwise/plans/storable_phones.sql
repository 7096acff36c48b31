-- Stored form of each requested phone: its first 13 ASCII digits, null when there are none.
SELECT request_id, rep_id, phone,
       CASE WHEN phone IS NULL OR regexp_replace(phone, '[^0-9]', '', 'g') = '' THEN NULL
            ELSE substr(regexp_replace(phone, '[^0-9]', '', 'g'), 1, 13) END AS stored_phone
FROM phone_changes
