SELECT
    grouping(month, state, appointment_type)::INTEGER AS rollup_level,
    month,
    state,
    appointment_type,
    count(*) AS total_appointments,
    count(*) FILTER (status = 'completed') AS completed,
    round(1000 * count(*) FILTER (status = 'no_show') / count(*)) / 10 AS no_show_rate_pct,
    sum(earned) AS revenue_usd,
    count(DISTINCT patient_id) AS active_patients
FROM appointment_facts JOIN stg_patients USING (patient_id)
GROUP BY CUBE (month, state, appointment_type)
HAVING count(*) > 0
