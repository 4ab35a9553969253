WITH placed AS (
    SELECT
        lifetime_revenue_usd AS amount,
        (10 * (row_number() OVER (ORDER BY amount DESC) - 1) // count(*) OVER () + 1)::INTEGER AS decile
    FROM dim_patients
)
SELECT
    decile,
    count(*) AS patients,
    min(amount) AS min_revenue_usd,
    max(amount) AS max_revenue_usd,
    sum(amount) AS revenue_usd,
    100 * sum(sum(amount)) OVER (ORDER BY decile) / nullif(sum(sum(amount)) OVER (), 0) AS cumulative_share_pct
FROM placed
GROUP BY decile
