SELECT
    month,
    count(*) AS total_appointments,
    count(*) FILTER (WHERE status = 'completed') AS completed,
    count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE status = 'no_show') AS no_shows,
    -- Scaled before the division, a true half is exact and rounds up.
    round(1000 * no_shows / total_appointments) / 10 AS no_show_rate_pct,
    sum(earned) AS revenue_usd,
    count(DISTINCT patient_id) AS active_patients
FROM appointment_facts
GROUP BY month
