SELECT *
FROM (
    SELECT 'agg_monthly_appointments' AS table_name, month, no_show_rate_pct AS rate FROM agg_monthly_appointments
    UNION ALL SELECT 'agg_lab_results_by_test', month, abnormal_rate_pct FROM agg_lab_results_by_test
    UNION ALL SELECT 'stg_lab_results', date_trunc('month', collected_at)::DATE, result_value
    FROM stg_lab_results WHERE unit = '%'
)
WHERE rate < 0 OR rate > 100
