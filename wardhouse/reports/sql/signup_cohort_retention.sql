WITH members AS (
    SELECT
        patient_id,
        date_trunc('month', signup_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM stg_patients
    WHERE patient_id IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT patient_id) AS active_patients,
    round(1000 * active_patients / cohort_size) / 10 AS retention_pct,
    sum(sum(earned)) OVER (PARTITION BY cohort_month ORDER BY month) AS cumulative_revenue_usd
FROM dated_visits JOIN members USING (patient_id)
WHERE month >= cohort_month
GROUP BY cohort_month, month, cohort_size
