SELECT *, count(*) AS occurrences
FROM (
    SELECT 'gender', raw.gender, gender FROM clean_patients
    UNION ALL SELECT 'state', raw.state, state FROM clean_patients
    UNION ALL SELECT 'status', raw.status, status FROM clean_appointments
) spellings (column_name, raw_value, clean_value)
GROUP BY ALL
