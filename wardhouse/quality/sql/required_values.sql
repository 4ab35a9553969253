-- Every value that a not-null rule looks at: the rule, the key of its row, and whether it is missing.
SELECT 'stg_patients.patient_id.not_null' AS rule_name, patient_id AS row_key, patient_id IS NULL AS missing
FROM stg_patients
UNION ALL SELECT 'stg_patients.date_of_birth.not_null', patient_id, date_of_birth IS NULL FROM stg_patients
UNION ALL SELECT 'stg_appointments.appointment_id.not_null', appointment_id, appointment_id IS NULL
FROM stg_appointments
UNION ALL SELECT 'stg_appointments.patient_id.not_null', appointment_id, patient_id IS NULL FROM stg_appointments
UNION ALL SELECT 'stg_appointments.status.not_null', appointment_id, status IS NULL FROM stg_appointments
UNION ALL SELECT 'stg_lab_results.result_id.not_null', result_id, result_id IS NULL FROM stg_lab_results
UNION ALL SELECT 'stg_lab_results.result_value.not_null', result_id, result_value IS NULL FROM stg_lab_results
UNION ALL SELECT 'dim_patients.patient_id.not_null', patient_id, patient_id IS NULL FROM dim_patients
UNION ALL SELECT 'agg_monthly_appointments.month.not_null', NULL, month IS NULL FROM agg_monthly_appointments
