-- The raw lab results whose value is a number, typed.
SELECT
    trim(COLUMNS(['result_id', 'patient_id', 'test_name'])),
    measured.measurement AS result_value,
    trim(raw.unit) AS unit,
    taken.reading AS collected_at,
    raw._source_file,
    raw._ingested_at
FROM lab_results raw
JOIN readable_numbers measured ON measured.written = raw.result_value
LEFT JOIN readable_times taken ON taken.written = raw.collected_at
