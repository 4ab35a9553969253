-- Once the bad rows are set aside, only a month with negative revenue can still break a rule.
WITH people AS (
    SELECT * FROM stg_patients WHERE patient_id IS NOT NULL AND date_of_birth IS NOT NULL
), bookings AS (
    SELECT * FROM appointment_facts SEMI JOIN people USING (patient_id)
    WHERE appointment_id IS NOT NULL AND status IS NOT NULL AND scheduled_at IS NOT NULL
), findings AS (
    SELECT * FROM stg_lab_results QUALIFY count(result_id) OVER (PARTITION BY result_id) = 1
), counts (table_name, row_count, quarantined) AS (
    SELECT 'stg_patients', count(*), (SELECT count(*) FROM stg_patients) - count(*) FROM people
    UNION ALL SELECT 'stg_appointments', count(*), (SELECT count(*) FROM stg_appointments) - count(*) FROM bookings
    UNION ALL SELECT 'stg_lab_results', count(*), (SELECT count(*) FROM stg_lab_results) - count(*) FROM findings
    UNION ALL SELECT 'dim_patients', count(*), 0 FROM people
    UNION ALL SELECT 'agg_monthly_appointments', count(DISTINCT month), 0 FROM bookings
    UNION ALL SELECT 'agg_lab_results_by_test', count(DISTINCT (test_name, unit, date_trunc('month', collected_at))), 0
    FROM findings
)
SELECT *, NOT EXISTS (SELECT month FROM bookings GROUP BY month HAVING sum(earned) < 0) AS published FROM counts
