WITH closes AS (
    SELECT DISTINCT
        date_trunc('month', scheduled_at)::DATE AS month,
        epoch_us(month + INTERVAL '1 month 5 days') AS closed
    FROM clean_appointments
), known_then AS (
    SELECT DISTINCT ON (month, appointment_id) *
    FROM closes JOIN clean_appointments ON epoch_us(_ingested_at) < closed
    ORDER BY _ingested_at DESC, choice
), counted AS (
    SELECT month, true AS closing, if(status = 'completed', coalesce(price_usd, 0), 0) AS earned
    FROM known_then booking
    SEMI JOIN clean_patients person ON person.patient_id = booking.patient_id AND epoch_us(person._ingested_at) < closed
    WHERE date_trunc('month', scheduled_at) = month
    UNION ALL
    SELECT month, false, earned FROM appointment_facts WHERE month IS NOT NULL
)
SELECT
    month,
    count(*) FILTER (closing) AS appointments_at_close,
    count(*) FILTER (NOT closing) AS appointments_final,
    sum(if(closing, earned, 0)) AS revenue_at_close,
    sum(if(closing, 0, earned)) AS revenue_final,
    revenue_final - revenue_at_close AS revenue_change
FROM counted
GROUP BY month
