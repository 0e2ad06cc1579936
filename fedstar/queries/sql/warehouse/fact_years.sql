-- uses: fact_budget_focus_area, fact_budget_expense, fact_income, fact_health_service, fact_cyp
-- uses: fact_client_profile, fact_response, fact_response_service, fact_response_gender, fact_training
SELECT table_name, date_key, count(*) AS row_count, sum(project_key) AS project_key_total,
       coalesce(sum(measure), 0) AS measure_total, md5(string_agg(content, ' ' ORDER BY content)) AS content
FROM (
    SELECT 'fact_budget_focus_area', date_key, project_key, actual_amount, f::TEXT FROM fact_budget_focus_area f
    UNION ALL
    SELECT 'fact_budget_expense', date_key, project_key, actual_amount, f::TEXT FROM fact_budget_expense f
    UNION ALL
    SELECT 'fact_income', date_key, NULL, local_income, f::TEXT FROM fact_income f
    UNION ALL
    SELECT 'fact_health_service', date_key, NULL, service_count, f::TEXT FROM fact_health_service f
    UNION ALL
    SELECT 'fact_cyp', date_key, NULL, cyp_value, f::TEXT FROM fact_cyp f
    UNION ALL
    SELECT 'fact_client_profile', date_key, NULL, total_clients, f::TEXT FROM fact_client_profile f
    UNION ALL
    SELECT 'fact_response', date_key, NULL, grant_usd, f::TEXT FROM fact_response f
    UNION ALL
    SELECT 'fact_response_service', date_key, NULL, service_count::BIGINT, f::TEXT FROM fact_response_service f
    UNION ALL
    SELECT 'fact_response_gender', date_key, NULL, service_count::BIGINT, f::TEXT FROM fact_response_gender f
    UNION ALL
    SELECT 'fact_training', date_key, NULL, people_trained, f::TEXT FROM fact_training f
) stored(table_name, date_key, project_key, measure, content)
GROUP BY ALL
