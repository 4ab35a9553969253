-- Every raw spelling of an event time that can be read, with its value.
SELECT
    written,
    try_cast(replace(regexp_extract(written, '\d+[-/]\d+[-/]\d+([ T][\d:.]+)?'), '/', '-') AS TIMESTAMP) AS reading
FROM (
    SELECT signup_at AS written FROM patients
    UNION SELECT scheduled_at FROM appointments
    UNION SELECT collected_at FROM lab_results
)
WHERE regexp_full_match(
        written,
        '[\s\v]*\d{4}(-\d\d?-|/\d\d?/)\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?)?[\s\v]*'
    )
    AND year(reading) > 0
