-- Profile records of the reps named in phone change requests.
SELECT rep_id, rep_name, CASE WHEN phone IS NULL OR phone = '' THEN '' ELSE phone END AS phone,
       CASE WHEN supervisor_id = 0 THEN NULL ELSE supervisor_id END AS supervisor_id
FROM reps WHERE rep_id IN (SELECT rep_id FROM phone_changes)
