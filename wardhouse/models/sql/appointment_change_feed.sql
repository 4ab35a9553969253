WITH loads AS (
    SELECT
        *,
        if(status = 'completed', coalesce(price_usd, 0), 0) AS earned,
        row_number() OVER (PARTITION BY appointment_id ORDER BY _ingested_at) AS load_no
    FROM clean_appointments
    WHERE choice = 1
)
SELECT
    later.appointment_id,
    later._ingested_at AS changed_at,
    concat_ws(
        ',',
        if(later.appointment_type IS DISTINCT FROM earlier.appointment_type, 'appointment_type', NULL),
        if(later.duration_minutes IS DISTINCT FROM earlier.duration_minutes, 'duration_minutes', NULL),
        if(later.patient_id IS DISTINCT FROM earlier.patient_id, 'patient_id', NULL),
        if(later.price_usd IS DISTINCT FROM earlier.price_usd, 'price_usd', NULL),
        if(later.provider_name IS DISTINCT FROM earlier.provider_name, 'provider_name', NULL),
        if(later.scheduled_at IS DISTINCT FROM earlier.scheduled_at, 'scheduled_at', NULL),
        if(later.status IS DISTINCT FROM earlier.status, 'status', NULL)
    ) AS changed_columns,
    earlier.status AS old_status,
    later.status AS new_status,
    (later.earned - earlier.earned)::DECIMAL(38, 2) AS revenue_change_usd
FROM loads later
JOIN loads earlier ON earlier.appointment_id = later.appointment_id AND earlier.load_no = later.load_no - 1
WHERE changed_columns <> ''
