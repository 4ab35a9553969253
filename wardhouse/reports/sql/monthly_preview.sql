SELECT * FROM agg_monthly_appointments ORDER BY month NULLS LAST LIMIT 5
