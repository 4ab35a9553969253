SELECT DISTINCT ON (patient_id) * EXCLUDE (raw, choice)
FROM clean_patients
ORDER BY _ingested_at DESC, choice
