SELECT
    test_name,
    unit,
    date_trunc('month', collected_at)::DATE AS month,
    count(*) AS total_results,
    -- A mean within a billionth of a half counts as that half.
    round(avg(result_value) + sign(avg(result_value)) * 1e-9, 2) AS avg_value,
    count(*) FILTER (WHERE result_flag = 'low') AS low_results,
    count(*) FILTER (WHERE result_flag = 'high') AS high_results,
    round(1000 * (low_results + high_results) / total_results) / 10 AS abnormal_rate_pct
FROM stg_lab_results
GROUP BY test_name, unit, month
