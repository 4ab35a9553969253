-- DuckDB counts edits in bytes, so each pair of names is first rewritten with one byte per distinct character.
WITH people AS (
    SELECT patient_id, date_of_birth, string_split(lower(first_name || ' ' || last_name), '') AS letters
    FROM stg_patients
    WHERE first_name <> '' AND last_name <> ''
), pairs AS (
    SELECT
        a.patient_id AS patient_id_a,
        b.patient_id AS patient_id_b,
        a.date_of_birth,
        a.letters AS letters_a,
        b.letters AS letters_b,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM people a
    JOIN people b ON a.date_of_birth = b.date_of_birth AND a.patient_id < b.patient_id
)
SELECT
    patient_id_a,
    patient_id_b,
    date_of_birth,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INTEGER AS edits
FROM pairs
WHERE edits <= 2
