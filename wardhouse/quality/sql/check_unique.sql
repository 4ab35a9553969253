SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'patients' AS table_name, patient_id AS key_value FROM patients
    UNION ALL SELECT 'appointments', appointment_id FROM appointments
    UNION ALL SELECT 'stg_lab_results', result_id FROM stg_lab_results
)
GROUP BY ALL
HAVING count(key_value) > 1
