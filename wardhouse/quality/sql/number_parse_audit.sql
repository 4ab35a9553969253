WITH cells AS (
    SELECT
        *,
        CASE column_name WHEN 'duration_minutes' THEN minutes WHEN 'price_usd' THEN price ELSE measurement END AS number
    FROM (
        SELECT 'duration_minutes' AS column_name, duration_minutes AS written FROM appointments
        UNION ALL SELECT 'price_usd', price_usd FROM appointments
        UNION ALL SELECT 'result_value', result_value FROM lab_results
    )
    LEFT JOIN readable_numbers USING (written)
)
SELECT
    column_name,
    count(*) - count(written) AS missing,
    count(written) FILTER (number IS NULL AND in_digits IS NOT TRUE) AS unreadable,
    count(*) FILTER (number IS NULL AND in_digits) AS out_of_range,
    count(number) AS usable,
    min(number) FILTER (isfinite(number)) AS smallest,
    max(number) FILTER (isfinite(number)) AS largest
FROM cells
GROUP BY column_name
