SELECT
    test_name,
    count(*) AS results,
    round(1000 * count(nullif(result_flag, 'normal')) / count(*)) / 10 AS abnormal_rate_pct
FROM stg_lab_results
GROUP BY ALL
