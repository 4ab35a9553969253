WITH bounds AS (
    SELECT test_name, try_cast(COLUMNS('^normal') AS DOUBLE) FROM revised_ranges
)
SELECT
    result_id,
    patient_id,
    test_name,
    result_value,
    collected_at,
    result_flag AS old_flag,
    if(result_value < normal_low, 'low', if(result_value > normal_high, 'high', 'normal')) AS new_flag,
    normal_low,
    normal_high
FROM flagged_results
LEFT JOIN bounds USING (test_name)
WHERE old_flag <> new_flag
