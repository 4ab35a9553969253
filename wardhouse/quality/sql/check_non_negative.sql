SELECT *
FROM (
    SELECT 'agg_monthly_appointments' AS table_name, month::VARCHAR AS row_key, revenue_usd AS amount_usd
    FROM agg_monthly_appointments
    UNION ALL SELECT 'dim_patients', patient_id, lifetime_revenue_usd FROM dim_patients
    UNION ALL SELECT 'stg_appointments', appointment_id, price_usd FROM stg_appointments
)
WHERE amount_usd < 0
