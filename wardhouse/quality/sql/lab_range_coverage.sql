SELECT
    result.test_name,
    result.unit,
    trim(bounds.unit) AS range_unit,
    CASE
        WHEN result.normal_low IS NULL AND result.normal_high IS NULL THEN 'no_range'
        WHEN (result.unit = trim(bounds.unit)) IS NOT TRUE THEN 'unit_mismatch'
        WHEN result.normal_low IS NULL OR result.normal_high IS NULL THEN 'one_sided'
        ELSE 'full'
    END AS coverage,
    count(*) AS results,
    count(nullif(result_flag, 'normal')) AS abnormal_results
FROM stg_lab_results result
LEFT JOIN lab_reference_ranges bounds ON bounds.test_name = result.test_name
GROUP BY ALL
