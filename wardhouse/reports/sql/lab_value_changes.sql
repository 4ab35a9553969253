WITH readings AS (
    SELECT DISTINCT ON (patient_id, test_name, unit, collected_at)
        patient_id, test_name, unit, collected_at, result_value, result_flag
    FROM stg_lab_results
    WHERE isfinite(result_value) AND patient_id IS NOT NULL AND test_name IS NOT NULL AND collected_at IS NOT NULL
    ORDER BY result_value DESC
)
SELECT
    *,
    lag(result_value) OVER series AS previous_value,
    lag(result_flag) OVER series AS previous_flag,
    (collected_at::DATE - lag(collected_at::DATE) OVER series)::INTEGER AS days_between,
    100 * (result_value - previous_value) / nullif(previous_value, 0) AS change_pct
FROM readings
WINDOW series AS (PARTITION BY patient_id, test_name, unit ORDER BY collected_at)
QUALIFY previous_value IS NOT NULL
