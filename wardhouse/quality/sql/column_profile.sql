WITH cells AS (
    SELECT 'patients' AS table_name, column_name, cell
    FROM patients UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'appointments', column_name, cell
    FROM appointments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
    UNION ALL SELECT 'lab_results', column_name, cell
    FROM lab_results UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^_]')))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS nulls,
    count(*) FILTER (trim(cell) = '') AS blanks,
    count(*) FILTER (trim(cell) NOT IN ('', cell)) AS padded,
    count(DISTINCT cell) AS distinct_values,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) AS top_value,
    nullif(max(copies), 0) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells)
GROUP BY table_name, column_name
