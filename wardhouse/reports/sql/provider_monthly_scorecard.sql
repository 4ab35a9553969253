WITH months AS (
    SELECT
        provider_name,
        month,
        count(*) AS total_appointments,
        round(1000 * count(*) FILTER (status = 'no_show') / count(*)) / 10 AS no_show_rate_pct,
        sum(earned) AS revenue_usd,
        count(DISTINCT patient_id) AS active_patients,
        avg(duration_minutes) FILTER (status = 'completed') AS avg_minutes,
        lag(revenue_usd) OVER (PARTITION BY provider_name ORDER BY month) AS earlier
    FROM appointment_facts
    WHERE provider_name IS NOT NULL AND month IS NOT NULL
    GROUP BY provider_name, month
)
SELECT
    * EXCLUDE (earlier),
    round((revenue_usd - earlier) * 100000 / nullif(earlier * 100, 0)) / 10 AS growth_pct,
    rank() OVER (PARTITION BY month ORDER BY revenue_usd DESC) AS revenue_rank
FROM months
