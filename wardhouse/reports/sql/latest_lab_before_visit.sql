WITH nearest AS (
    SELECT appointment_id, booking.patient_id, scheduled_at, max(collected_at) AS last_collected_at
    FROM stg_appointments booking
    LEFT JOIN stg_lab_results result ON result.patient_id = booking.patient_id AND collected_at <= scheduled_at
    GROUP BY ALL
)
SELECT
    nearest.*,
    count(result_flag) AS results,
    count(nullif(result_flag, 'normal')) AS abnormal_results,
    (scheduled_at::DATE - last_collected_at::DATE)::INTEGER AS age_days
FROM nearest
LEFT JOIN stg_lab_results result ON result.patient_id = nearest.patient_id AND collected_at = last_collected_at
GROUP BY ALL
