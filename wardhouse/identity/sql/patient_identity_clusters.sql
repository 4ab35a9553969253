WITH RECURSIVE people AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS holders FROM stg_patients WHERE patient_id IS NOT NULL
), links (here, there) AS (
    SELECT a.patient_id, b.patient_id FROM people a JOIN people b USING (email) WHERE a.holders <= 10
    UNION
    SELECT a.patient_id, b.patient_id FROM people a JOIN people b USING (first_name, last_name, date_of_birth)
    WHERE first_name <> '' AND last_name <> ''
), reached (patient_id, here) AS (
    SELECT patient_id, patient_id FROM people
    UNION
    SELECT patient_id, there FROM reached JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS person_size FROM reached GROUP BY patient_id
