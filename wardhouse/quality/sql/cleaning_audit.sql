SELECT
    *,
    bronze_rows - silver_rows AS removed,
    round_even(1000 * removed / nullif(bronze_rows, 0), 0) / 10 AS removed_pct
FROM (
    SELECT 'patients', count(*), (SELECT count(*) FROM stg_patients) FROM patients
    UNION ALL SELECT 'appointments', count(*), (SELECT count(*) FROM stg_appointments) FROM appointments
    UNION ALL SELECT 'lab_results', count(*), (SELECT count(*) FROM stg_lab_results) FROM lab_results
) counts (table_name, bronze_rows, silver_rows)
