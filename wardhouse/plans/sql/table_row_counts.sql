SELECT 'bronze' AS layer, 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'bronze', 'appointments', count(*) FROM appointments
UNION ALL SELECT 'bronze', 'lab_results', count(*) FROM lab_results
UNION ALL SELECT 'bronze', 'lab_reference_ranges', count(*) FROM lab_reference_ranges
UNION ALL SELECT layer, model, row_count FROM model_outcomes
