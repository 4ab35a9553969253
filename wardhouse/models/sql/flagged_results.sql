-- The numeric results with their bounds, flag and lineage.
SELECT
    results.*,
    try_cast(bounds.normal_low AS DOUBLE) AS lowest,
    try_cast(bounds.normal_high AS DOUBLE) AS highest,
    if(result_value < lowest, 'low', if(result_value > highest, 'high', 'normal')) AS result_flag
FROM numeric_results results
LEFT JOIN lab_reference_ranges bounds ON bounds.test_name = results.test_name
