-- Each model with its rows, whether a gated build reaches it, and whether it passes its own rules.
WITH models (layer, model, row_count, upstream) AS (
    SELECT 'silver', 'stg_patients', count(*), []::VARCHAR[] FROM stg_patients
    UNION ALL SELECT 'silver', 'stg_appointments', count(*), ['stg_patients'] FROM stg_appointments
    UNION ALL SELECT 'silver', 'stg_lab_results', count(*), [] FROM stg_lab_results
    UNION ALL SELECT 'gold', 'dim_patients', count(*), ['stg_patients', 'stg_appointments'] FROM dim_patients
    UNION ALL SELECT 'gold', 'agg_monthly_appointments', count(*), ['stg_patients', 'stg_appointments']
    FROM agg_monthly_appointments
    UNION ALL SELECT 'gold', 'agg_lab_results_by_test', count(*), ['stg_lab_results'] FROM agg_lab_results_by_test
), broken AS (
    SELECT split_part(rule_name, '.', 1) AS offender FROM quality_report WHERE failures > 0
)
SELECT
    layer,
    model,
    row_count,
    NOT EXISTS (SELECT 1 FROM broken WHERE list_contains(upstream, offender)) AS built,
    model NOT IN (SELECT offender FROM broken) AS sound
FROM models
