-- All active reps in directory form (no search terms).
SELECT rep_id, rep_name, CASE WHEN phone IS NULL OR phone = '' THEN '' ELSE phone END AS phone,
       CASE WHEN phone IS NULL OR phone = '' THEN '' ELSE phone END AS phone_copy,
       CASE WHEN supervisor_id = 0 THEN NULL ELSE supervisor_id END AS supervisor_id
FROM reps WHERE terminated_on IS NULL
