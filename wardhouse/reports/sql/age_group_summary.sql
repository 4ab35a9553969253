SELECT
    age_group,
    count(patient_id) AS patients,
    round_even(sum(total_appointments) * 10 / count(*), 0) / 10 AS avg_appointments,
    round_even(sum(lifetime_revenue_usd) * 100 / (count(*) * 10), 0) / 10 AS avg_revenue
FROM dim_patients
GROUP BY age_group
