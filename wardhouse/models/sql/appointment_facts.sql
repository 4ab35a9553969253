-- Silver appointments with their month and with what they earned.
SELECT
    *,
    date_trunc('month', scheduled_at)::DATE AS month,
    if(status = 'completed', coalesce(price_usd, 0), 0) AS earned
FROM stg_appointments
