WITH nights AS (
    SELECT table_name, load_date, count(loaded.load_date) AS row_count
    FROM (
        SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
        FROM nightly_rows
        GROUP BY table_name
    )
    LEFT JOIN nightly_rows loaded USING (table_name, load_date)
    GROUP BY ALL
), judged AS (
    SELECT *, (
        SELECT if(count(*) = 4, avg(past.row_count), NULL) FROM nights past
        WHERE past.table_name = night.table_name AND night.load_date - past.load_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM nights night
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN baseline IS NULL THEN 'no_baseline'
        WHEN row_count > 2 * baseline THEN 'spike'
        WHEN row_count * 2 < baseline THEN 'drop'
        ELSE 'ok'
    END AS verdict
FROM judged
