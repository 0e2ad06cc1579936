-- uses: dim_country, dim_organisation, dim_project, dim_service_point, reference_dimensions, observed_dimensions
-- uses: fact_budget_focus_area, fact_budget_expense, fact_income, fact_health_service, fact_cyp, fact_client_profile
-- uses: fact_response, fact_response_service, fact_response_gender, fact_training
-- uses: calendar, assign_country_regions, uin_traceability, user_access_scopes, all_exceptions, classify_responses
SELECT dimension_name AS table_name, count(*) AS row_count FROM reference_dimensions GROUP BY 1
UNION ALL SELECT dimension_name, count(*) FROM observed_dimensions GROUP BY 1
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_organisation', count(*) FROM dim_organisation
UNION ALL SELECT 'dim_project', count(*) FROM dim_project
UNION ALL SELECT 'dim_service_point', count(*) FROM dim_service_point
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'fact_budget_focus_area', count(*) FROM fact_budget_focus_area
UNION ALL SELECT 'fact_budget_expense', count(*) FROM fact_budget_expense
UNION ALL SELECT 'fact_income', count(*) FROM fact_income
UNION ALL SELECT 'fact_health_service', count(*) FROM fact_health_service
UNION ALL SELECT 'fact_cyp', count(*) FROM fact_cyp
UNION ALL SELECT 'fact_client_profile', count(*) FROM fact_client_profile
UNION ALL SELECT 'fact_response', count(*) FROM fact_response
UNION ALL SELECT 'fact_response_service', count(*) FROM fact_response_service
UNION ALL SELECT 'fact_response_gender', count(*) FROM fact_response_gender
UNION ALL SELECT 'fact_training', count(*) FROM fact_training
UNION ALL SELECT 'bridge_country_region', count(*) FROM assign_country_regions
UNION ALL SELECT 'bridge_source_map', count(*) FROM uin_traceability
UNION ALL SELECT 'user_access', count(*) FROM user_access_scopes
UNION ALL SELECT 'quarantine_rows', count(reject_rule) FROM classify_responses
UNION ALL
SELECT 'load_exceptions', count(DISTINCT concat(exception_source, '|', exception_type, '|', subject, '|', detail))
FROM all_exceptions
