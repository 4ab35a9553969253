WITH loads AS (
    SELECT *, struct_pack(first_name, last_name, gender, date_of_birth, state, email, signup_at) AS details
    FROM clean_patients
    WHERE choice = 1 AND patient_id IS NOT NULL
), versions AS (
    SELECT * FROM loads
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY patient_id ORDER BY _ingested_at)
)
SELECT
    patient_id,
    (row_number() OVER in_load_order)::INTEGER AS version_no,
    details.*,
    _ingested_at AS valid_from,
    lead(_ingested_at) OVER in_load_order AS valid_to,
    valid_to IS NULL AS is_current
FROM versions
WINDOW in_load_order AS (PARTITION BY patient_id ORDER BY _ingested_at)
