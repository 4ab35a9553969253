SELECT *
FROM (
    SELECT 'appointments' AS table_name, appointment_id AS row_key, patient_id FROM clean_appointments
    UNION ALL SELECT 'stg_appointments', appointment_id, patient_id FROM stg_appointments
    UNION ALL SELECT 'stg_lab_results', result_id, patient_id FROM stg_lab_results
)
ANTI JOIN stg_patients USING (patient_id)
WHERE patient_id IS NOT NULL
