-- Every raw appointment row, typed and standardised. `choice` is 1 for the row that wins within its id and load.
SELECT
    *,
    row_number() OVER (
        PARTITION BY appointment_id, _ingested_at
        ORDER BY patient_id, provider_name, appointment_type, scheduled_at, status, duration_minutes, price_usd
    ) AS choice
FROM (
    SELECT
        trim(COLUMNS(['appointment_id', 'patient_id', 'provider_name', 'appointment_type'])),
        booked.reading AS scheduled_at,
        statuses.label AS status,
        lasted.minutes AS duration_minutes,
        billed.price AS price_usd,
        raw._ingested_at,
        raw
    FROM appointments raw
    LEFT JOIN (
        VALUES ('completed', 'completed'), ('cancelled', 'cancelled'), ('canceled', 'cancelled'),
            ('no_show', 'no_show'), ('no show', 'no_show')
    ) statuses (spelling, label) ON statuses.spelling = lower(raw.status)
    LEFT JOIN readable_times booked ON booked.written = raw.scheduled_at
    LEFT JOIN readable_numbers lasted ON lasted.written = raw.duration_minutes
    LEFT JOIN readable_numbers billed ON billed.written = raw.price_usd
)
