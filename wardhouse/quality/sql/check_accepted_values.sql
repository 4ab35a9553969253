SELECT table_name, column_name, bad_value, count(*) AS occurrences
FROM (
    SELECT 'patients' AS table_name, 'gender' AS column_name, gender AS bad_value FROM patients
    UNION ALL SELECT 'appointments', 'status', status FROM appointments
    UNION ALL SELECT 'stg_patients', 'gender', gender FROM stg_patients
    UNION ALL SELECT 'stg_appointments', 'status', status FROM stg_appointments
    UNION ALL SELECT 'stg_lab_results', 'result_flag', result_flag FROM stg_lab_results
    UNION ALL SELECT 'dim_patients', 'age_group', age_group FROM dim_patients
)
JOIN (
    VALUES ('gender', ['male', 'female', 'unknown']), ('status', ['completed', 'cancelled', 'no_show']),
        ('result_flag', ['low', 'normal', 'high']), ('age_group', ['18-29', '30-44', '45-59', '60+'])
) lists (column_name, accepted) USING (column_name)
WHERE NOT list_contains(accepted, bad_value)
GROUP BY ALL
