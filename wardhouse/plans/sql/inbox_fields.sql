-- Every inbox line split into fields, beside the text and the names of its file's header.
WITH stripped AS (
    SELECT
        *,
        regexp_replace(line_text, '\r$', '') AS line,
        line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header
    FROM inbox_lines
), separated AS (
    SELECT *, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line), ',("(?:[^"]|"")*"|[^,]*)', 1
        )
    ] AS fields
    FROM stripped
)
SELECT
    *,
    first(line) OVER from_top AS header_line,
    first([lower(trim(field)) FOR field IN fields]) OVER from_top AS header_names
FROM separated
WINDOW from_top AS (PARTITION BY file_name ORDER BY line_id)
