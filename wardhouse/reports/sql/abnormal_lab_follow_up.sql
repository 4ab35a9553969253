SELECT
    result_id,
    patient_id,
    test_name,
    collected_at,
    result_flag,
    next_appointment_id,
    next_visit_at,
    (next_visit_at <= collected_at + INTERVAL 720 HOUR) IS TRUE AS followed_up
FROM stg_lab_results finding
LEFT JOIN LATERAL (
    SELECT appointment_id AS next_appointment_id, scheduled_at AS next_visit_at
    FROM dated_visits visit
    WHERE visit.patient_id = finding.patient_id AND visit.scheduled_at > finding.collected_at
    ORDER BY scheduled_at, appointment_id NULLS LAST
    LIMIT 1
) ON true
WHERE result_flag <> 'normal' AND collected_at IS NOT NULL
