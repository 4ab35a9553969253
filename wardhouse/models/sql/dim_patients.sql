SELECT
    patient_id,
    first_name,
    last_name,
    gender,
    state,
    2026 - year(date_of_birth) AS age,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_group,
    signup_at,
    count(booking.patient_id) AS total_appointments,
    count(*) FILTER (WHERE status = 'completed') AS completed_appointments,
    min(scheduled_at) AS first_appointment_at,
    max(scheduled_at) AS last_appointment_at,
    coalesce(sum(earned), 0) AS lifetime_revenue_usd
FROM stg_patients
LEFT JOIN appointment_facts booking USING (patient_id)
GROUP BY patient_id, first_name, last_name, gender, state, date_of_birth, signup_at
