-- Every raw row of the three growing sources, with its UTC load date and its event time as written.
SELECT table_name, make_timestamp(epoch_us(_ingested_at))::DATE AS load_date, written
FROM (
    SELECT 'patients' AS table_name, _ingested_at, signup_at AS written FROM patients
    UNION ALL SELECT 'appointments', _ingested_at, scheduled_at FROM appointments
    UNION ALL SELECT 'lab_results', _ingested_at, collected_at FROM lab_results
)
