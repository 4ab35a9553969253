WITH files AS (
    SELECT
        file_name,
        min(received_at) AS received_at,
        count(*) - 1 AS data_lines,
        any_value(header_names) AS found,
        [
            'appointment_id', 'patient_id', 'provider_name', 'appointment_type',
            'scheduled_at', 'status', 'duration_minutes', 'price_usd'
        ] AS expected
    FROM inbox_fields
    GROUP BY file_name
), compared AS (
    SELECT
        *,
        [name FOR name IN expected IF NOT list_contains(found, name)] AS lacking,
        [name FOR name IN list_distinct(found) IF name <> '' AND NOT list_contains(expected, name)] AS added,
        [list_position(found, name) FOR name IN expected IF list_contains(found, name)] AS places
    FROM files
)
SELECT
    file_name,
    received_at,
    data_lines,
    coalesce(array_to_string(list_sort(lacking), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(added), ','), '') AS extra_columns,
    places <> list_sort(places) AS reordered
FROM compared
