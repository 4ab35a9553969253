WITH paused AS (
    SELECT
        *,
        scheduled_at > lag(scheduled_at) OVER (PARTITION BY patient_id ORDER BY scheduled_at) + INTERVAL 720 HOUR
            AS resumes
    FROM dated_visits
), numbered AS (
    SELECT *, 1 + count(*) FILTER (resumes) OVER (PARTITION BY patient_id ORDER BY scheduled_at) AS episode FROM paused
)
SELECT
    patient_id,
    episode::INTEGER AS episode_no,
    min(scheduled_at) AS started_at,
    max(scheduled_at) AS ended_at,
    count(*) AS visits,
    count(DISTINCT provider_name) AS providers,
    sum(earned) AS revenue_usd
FROM numbered
GROUP BY ALL
