WITH versions (table_name, row_key, _ingested_at, choice, known) AS (
    SELECT 'patients', patient_id, _ingested_at, choice, true FROM clean_patients
    UNION ALL
    SELECT 'appointments', appointment_id, _ingested_at, choice, patient_id IN (SELECT patient_id FROM stg_patients)
    FROM clean_appointments
)
SELECT
    table_name,
    row_key,
    _ingested_at,
    CASE
        WHEN _ingested_at < max(_ingested_at) OVER (PARTITION BY table_name, row_key) THEN 'superseded'
        WHEN choice > 1 THEN 'duplicate'
        WHEN known IS NOT TRUE THEN 'orphan'
    END AS reason
FROM versions
QUALIFY reason IS NOT NULL
UNION ALL
SELECT 'lab_results', trim(result_id), _ingested_at, 'not_numeric'
FROM lab_results ANTI JOIN readable_numbers ON written = result_value
