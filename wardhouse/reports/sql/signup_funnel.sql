WITH journeys AS (
    SELECT
        person.patient_id,
        signup_at::DATE AS signup_date,
        count(scheduled_at) AS bookings,
        count(DISTINCT scheduled_at::DATE) FILTER (status = 'completed') AS visit_days,
        min(scheduled_at::DATE) FILTER (status = 'completed') AS first_visit
    FROM stg_patients person
    LEFT JOIN stg_appointments booking ON booking.patient_id = person.patient_id AND scheduled_at >= signup_at
    WHERE person.patient_id IS NOT NULL AND signup_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    date_trunc('month', signup_date)::DATE AS signup_month,
    count(*) AS signed_up,
    count(*) FILTER (bookings > 0) AS booked,
    count(*) FILTER (visit_days > 0) AS visited,
    count(*) FILTER (visit_days > 1) AS came_back,
    avg(first_visit - signup_date) AS avg_days_to_visit
FROM journeys
GROUP BY ALL
