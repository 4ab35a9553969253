WITH slots AS (
    SELECT appointment_id, provider_name, scheduled_at, scheduled_at + to_minutes(duration_minutes) AS ends_at
    FROM stg_appointments
    WHERE status IN ('completed', 'no_show')
)
SELECT slot.*, count(*) AS overlap_count
FROM slots slot
JOIN slots other
    ON other.provider_name = slot.provider_name
    AND other.scheduled_at < slot.ends_at
    AND slot.scheduled_at < other.ends_at
WHERE other.appointment_id IS DISTINCT FROM slot.appointment_id
GROUP BY ALL
