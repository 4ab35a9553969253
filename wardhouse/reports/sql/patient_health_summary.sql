WITH dated AS (
    SELECT *, collected_at = max(collected_at) OVER (PARTITION BY patient_id, test_name) AS is_latest
    FROM stg_lab_results
    WHERE test_name IS NOT NULL AND collected_at IS NOT NULL
)
SELECT
    patient_id,
    age_group,
    completed_appointments,
    last_visit_at,
    count(test_name) AS results,
    count(DISTINCT test_name) AS tests,
    max(collected_at) AS last_result_at,
    coalesce(
        string_agg(DISTINCT test_name, '|' ORDER BY test_name) FILTER (is_latest AND result_flag <> 'normal'), ''
    ) AS abnormal_tests
FROM dim_patients
LEFT JOIN (SELECT patient_id, max(scheduled_at) AS last_visit_at FROM dated_visits GROUP BY ALL) USING (patient_id)
LEFT JOIN dated USING (patient_id)
WHERE patient_id IS NOT NULL
GROUP BY ALL
