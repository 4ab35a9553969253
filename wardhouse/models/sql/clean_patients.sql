-- Every raw patient row, typed and standardised. `choice` is 1 for the row that wins within its id and load.
SELECT
    *,
    row_number() OVER (
        PARTITION BY patient_id, _ingested_at
        ORDER BY first_name, last_name, gender, date_of_birth, state, email, signup_at
    ) AS choice
FROM (
    SELECT
        trim(raw.patient_id) AS patient_id,
        upper(trim(raw.first_name)[:1]) || lower(trim(raw.first_name)[2:]) AS first_name,
        upper(trim(raw.last_name)[:1]) || lower(trim(raw.last_name)[2:]) AS last_name,
        coalesce(genders.label, 'unknown') AS gender,
        born.reading AS date_of_birth,
        upper(trim(raw.state)) AS state,
        nullif(lower(trim(raw.email)), '') AS email,
        joined.reading AS signup_at,
        raw._ingested_at,
        raw
    FROM patients raw
    LEFT JOIN (VALUES ('m', 'male'), ('male', 'male'), ('f', 'female'), ('female', 'female')) genders (spelling, label)
        ON genders.spelling = lower(trim(raw.gender))
    LEFT JOIN readable_birth_dates born ON born.written = raw.date_of_birth
    LEFT JOIN readable_times joined ON joined.written = raw.signup_at
)
