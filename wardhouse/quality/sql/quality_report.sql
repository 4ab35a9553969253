WITH offences (rule_name, failures) AS (
    SELECT 'stg_patients.patient_id.unique', count(patient_id)
    FROM (SELECT patient_id FROM stg_patients GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_appointments.appointment_id.unique', count(appointment_id)
    FROM (SELECT appointment_id FROM stg_appointments GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_lab_results.result_id.unique', count(*) FROM check_unique WHERE table_name = 'stg_lab_results'
    UNION ALL SELECT 'dim_patients.patient_id.unique', count(patient_id)
    FROM (SELECT patient_id FROM dim_patients GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'agg_monthly_appointments.month.unique', count(month)
    FROM (SELECT month FROM agg_monthly_appointments GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT name || '.not_null', (SELECT count(*) FROM check_not_null WHERE rule_name = name || '.not_null')
    FROM unnest([
        'stg_patients.patient_id', 'stg_patients.date_of_birth', 'stg_appointments.appointment_id',
        'stg_appointments.patient_id', 'stg_appointments.status', 'stg_lab_results.result_id',
        'stg_lab_results.result_value', 'dim_patients.patient_id', 'agg_monthly_appointments.month'
    ]) required (name)
    UNION ALL SELECT
        name || '.accepted_values',
        (SELECT count(*) FROM check_accepted_values WHERE table_name || '.' || column_name = name)
    FROM unnest([
        'stg_patients.gender', 'stg_appointments.status', 'stg_lab_results.result_flag', 'dim_patients.age_group'
    ]) listed (name)
    UNION ALL SELECT 'stg_appointments.patient_id.relationships', count(*)
    FROM check_relationship WHERE table_name = 'stg_appointments'
    UNION ALL SELECT 'agg_monthly_appointments.revenue_usd.non_negative', count(*)
    FROM check_non_negative WHERE table_name = 'agg_monthly_appointments'
    UNION ALL SELECT 'rates_between_0_and_100', count(*) FROM check_between WHERE table_name <> 'stg_lab_results'
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM offences
