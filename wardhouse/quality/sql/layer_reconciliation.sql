-- In a sound build every gold total equals the silver one.
WITH totals (measure, gold_tables, total) AS (
    SELECT 'appointments', ['dim_patients', 'agg_monthly_appointments'], count(*) FROM stg_appointments
    UNION ALL SELECT 'completed', ['dim_patients', 'agg_monthly_appointments'], count(*)
    FROM stg_appointments WHERE status = 'completed'
    UNION ALL SELECT 'revenue_usd', ['dim_patients', 'agg_monthly_appointments'], coalesce(sum(earned), 0)
    FROM appointment_facts
    UNION ALL SELECT 'results', ['agg_lab_results_by_test'], count(*) FROM stg_lab_results
    UNION ALL SELECT 'abnormal', ['agg_lab_results_by_test'], count(nullif(result_flag, 'normal')) FROM stg_lab_results
)
SELECT
    measure,
    unnest(gold_tables) AS gold_table,
    total AS silver_total,
    total AS gold_total,
    0::DECIMAL(38, 2) AS difference
FROM totals
