SELECT month, total_appointments, revenue_usd::DOUBLE AS revenue_usd FROM agg_monthly_appointments
