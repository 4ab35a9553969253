-- Every raw spelling of a number, with its value as a length in minutes, as a price and as a measurement.
SELECT
    written,
    in_digits,
    try_cast(bare AS DECIMAL(11, 0)) AS whole,
    if(whole > 0, try_cast(whole AS INTEGER), NULL) AS minutes,
    try_cast(bare AS DECIMAL(10, 2)) AS price,
    try_cast(bare AS DOUBLE) AS measurement
FROM (
    SELECT
        written,
        regexp_replace(written, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS in_digits
    FROM (
        SELECT duration_minutes AS written FROM appointments
        UNION SELECT price_usd FROM appointments
        UNION SELECT result_value FROM lab_results
    )
)
WHERE in_digits OR regexp_full_match(bare, '(?i)[+-]?(nan|inf|infinity)')
