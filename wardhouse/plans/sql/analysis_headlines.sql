SELECT
    round_even(coalesce(sum(revenue_usd), 0), 0)::BIGINT AS total_revenue_usd,
    strftime(first(month ORDER BY revenue_usd DESC, month NULLS LAST), '%B %Y') AS best_month,
    round_even(1000 * sum(no_shows) / sum(total_appointments), 0) / 10 AS overall_no_show_rate_pct
FROM agg_monthly_appointments
