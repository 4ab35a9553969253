SELECT 1 AS question_no, 'provider_no_show_rate' AS report_name, count(*) AS row_count FROM provider_no_show_rate
UNION ALL SELECT 2, 'revenue_growth', count(*) FROM revenue_growth
UNION ALL SELECT 3, 'top_patients_by_state', count(*) FROM top_patients_by_state
UNION ALL SELECT 4, 'abnormal_by_test_and_age', count(*) FROM abnormal_by_test_and_age
