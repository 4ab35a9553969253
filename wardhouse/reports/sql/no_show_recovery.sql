WITH missed AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dated_visits visit
        WHERE visit.patient_id = miss.patient_id
            AND visit.scheduled_at > miss.scheduled_at
            AND visit.scheduled_at <= miss.scheduled_at + INTERVAL 720 HOUR
    ) AS made_up
    FROM appointment_facts miss
    WHERE status IN ('no_show', 'cancelled') AND scheduled_at IS NOT NULL
)
SELECT
    month,
    status,
    count(*) AS misses,
    count(*) FILTER (made_up) AS recovered,
    round(1000 * recovered / misses) / 10 AS recovered_pct,
    coalesce(sum(price_usd) FILTER (NOT made_up), 0) AS lost_revenue_usd
FROM missed
GROUP BY month, status
