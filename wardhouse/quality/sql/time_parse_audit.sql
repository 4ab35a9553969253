SELECT
    column_name,
    count(*) - count(written) AS missing,
    count(reading) AS parsed,
    count(written) - count(reading) AS unreadable,
    min(reading) AS earliest,
    max(reading) AS latest
FROM (
    SELECT 'date_of_birth', raw.date_of_birth, date_of_birth::TIMESTAMP FROM clean_patients
    UNION ALL SELECT 'signup_at', raw.signup_at, signup_at FROM clean_patients
    UNION ALL SELECT 'scheduled_at', raw.scheduled_at, scheduled_at FROM clean_appointments
    UNION ALL SELECT 'collected_at', collected_at, reading
    FROM lab_results LEFT JOIN readable_times ON written = collected_at
) times (column_name, written, reading)
GROUP BY column_name
