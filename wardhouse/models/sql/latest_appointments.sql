-- The winning version of each appointment, orphans included.
SELECT DISTINCT ON (appointment_id) * EXCLUDE (raw, choice)
FROM clean_appointments
ORDER BY _ingested_at DESC, choice
