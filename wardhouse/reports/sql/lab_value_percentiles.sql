SELECT
    * EXCLUDE (sorted),
    sorted[(results * 25 + 999) // 1000] AS p025,
    sorted[(results * 500 + 999) // 1000] AS p500,
    sorted[(results * 975 + 999) // 1000] AS p975
FROM (
    SELECT test_name, unit, gender, age_group, count(*) AS results, list(result_value ORDER BY result_value) AS sorted
    FROM stg_lab_results JOIN dim_patients USING (patient_id)
    WHERE isfinite(result_value)
    GROUP BY ALL
)
