WITH active AS (
    SELECT DISTINCT patient_id, scheduled_at::DATE AS day FROM stg_appointments
)
SELECT
    activity_date,
    count(DISTINCT patient_id) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT patient_id) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT patient_id) AS active_30d
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM active)
LEFT JOIN active ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
