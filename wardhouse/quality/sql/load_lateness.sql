WITH delays AS (
    SELECT table_name, date_trunc('month', reading)::DATE AS month, (load_date - reading::DATE)::INTEGER AS delay
    FROM nightly_rows JOIN readable_times USING (written)
)
SELECT
    table_name,
    month,
    count(*) AS row_count,
    count(*) FILTER (delay > 3) AS late_rows,
    list(delay ORDER BY delay)[(row_count * 50 + 99) // 100] AS median_days,
    list(delay ORDER BY delay)[(row_count * 95 + 99) // 100] AS p95_days,
    max(delay) AS max_days
FROM delays
GROUP BY table_name, month
