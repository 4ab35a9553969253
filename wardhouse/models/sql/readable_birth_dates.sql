-- Every raw spelling of a birth date that can be read, with its value.
SELECT written, try_strptime(regexp_extract(written, '[\d/-]+'), ['%Y-%m-%d', '%d/%m/%Y', '%Y/%m/%d'])::DATE AS reading
FROM (SELECT DISTINCT date_of_birth AS written FROM patients)
WHERE regexp_full_match(written, '[\s\v]*(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)[\s\v]*')
    AND year(reading) > 0
