SELECT
    dimension,
    group_value,
    count(*) AS appointments,
    count(*) FILTER (status = 'no_show') AS no_shows,
    round(1000 * no_shows / count(*)) / 10 AS no_show_rate_pct
FROM (
    SELECT
        status,
        unnest(['appointment_type', 'weekday', 'hour']) AS dimension,
        unnest([appointment_type, dayname(scheduled_at), strftime(scheduled_at, '%H')]) AS group_value
    FROM stg_appointments
)
GROUP BY dimension, group_value
