SELECT node, kind, if(reached, outcome, 'skipped') AS status, if(reached, amount, NULL) AS row_count
FROM (
    SELECT model, 'model', 'built', row_count, built FROM model_outcomes
    UNION ALL
    SELECT rule_name, 'rule', status, failures, bool_and(built)
    FROM quality_report
    JOIN model_outcomes
        ON starts_with(rule_name, model) OR (starts_with(rule_name, 'rates') AND starts_with(model, 'agg'))
    GROUP BY ALL
) nodes (node, kind, outcome, amount, reached)
