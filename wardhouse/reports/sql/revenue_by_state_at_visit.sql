SELECT
    record.state,
    month,
    count(*) AS visits,
    sum(earned) AS revenue_usd,
    count(*) FILTER (record.state IS DISTINCT FROM today.state) AS moved_visits
FROM dated_visits
JOIN stg_patients today USING (patient_id)
JOIN patient_history record USING (patient_id)
WHERE (version_no = 1 OR epoch_us(valid_from) <= epoch_us(scheduled_at))
    AND (is_current OR epoch_us(scheduled_at) < epoch_us(valid_to))
GROUP BY ALL
