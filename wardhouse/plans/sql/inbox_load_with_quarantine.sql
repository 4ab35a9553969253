WITH judged AS (
    SELECT
        *,
        CASE
            WHEN line = '' THEN 'blank'
            WHEN line = header_line THEN 'repeated_header'
            WHEN NOT regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*)?)+') THEN 'bad_quotes'
            WHEN len(fields) <> len(header_names) THEN 'wrong_field_count'
            ELSE 'loaded'
        END AS outcome,
        if(outcome = 'loaded', [nullif(field, '') FOR field IN fields], NULL) AS cells
    FROM inbox_fields
    WHERE NOT is_header
)
SELECT
    line_id,
    file_name,
    outcome,
    cells[list_position(header_names, 'appointment_id')] AS appointment_id,
    cells[list_position(header_names, 'patient_id')] AS patient_id,
    cells[list_position(header_names, 'provider_name')] AS provider_name,
    cells[list_position(header_names, 'appointment_type')] AS appointment_type,
    cells[list_position(header_names, 'scheduled_at')] AS scheduled_at,
    cells[list_position(header_names, 'status')] AS status,
    cells[list_position(header_names, 'duration_minutes')] AS duration_minutes,
    cells[list_position(header_names, 'price_usd')] AS price_usd
FROM judged
