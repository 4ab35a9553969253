SELECT
    month,
    revenue_usd,
    lag(revenue_usd) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue,
    -- In whole cents and scaled before the division, a true half is exact and rounds away from zero.
    round((revenue_usd - prev_month_revenue) * 100000 / nullif(prev_month_revenue * 100, 0)) / 10 AS growth_pct
FROM agg_monthly_appointments
