-- uses: budget_variance, budget_variance_by_category, commodity_execution, organisation_income, service_delivery
-- uses: cyp_achievement, client_reach, youth_engagement, humanitarian_kpis, humanitarian_service_delivery
-- uses: displacement_reach, response_duration, gender_equity, safeguarding_services, safeguarding_training
SELECT view_name, calendar_year, count(*) AS row_count, coalesce(sum(figure), 0) AS measure_total
FROM (
    SELECT 'budget_variance', calendar_year, budget_amount FROM budget_variance
    UNION ALL SELECT 'budget_variance_by_category', calendar_year, budget_amount FROM budget_variance_by_category
    UNION ALL SELECT 'commodity_execution', calendar_year, commodity_budget FROM commodity_execution
    UNION ALL SELECT 'organisation_income', calendar_year, federation_income FROM organisation_income
    UNION ALL SELECT 'service_delivery', calendar_year, services_delivered FROM service_delivery
    UNION ALL SELECT 'cyp_achievement', calendar_year, cyp_achieved FROM cyp_achievement
    UNION ALL SELECT 'client_reach', calendar_year, total_clients FROM client_reach
    UNION ALL SELECT 'youth_engagement', calendar_year, youth_services FROM youth_engagement
    UNION ALL SELECT 'humanitarian_kpis', calendar_year, grant_usd FROM humanitarian_kpis
    UNION ALL SELECT 'humanitarian_service_delivery', calendar_year, services_delivered::BIGINT
              FROM humanitarian_service_delivery
    UNION ALL SELECT 'displacement_reach', calendar_year, people_reached_displacement::BIGINT FROM displacement_reach
    UNION ALL SELECT 'response_duration', calendar_year, response_duration_days FROM response_duration
    UNION ALL SELECT 'gender_equity', calendar_year, female_services::BIGINT FROM gender_equity
    UNION ALL SELECT 'safeguarding_services', calendar_year, sgbv_services::BIGINT FROM safeguarding_services
    UNION ALL SELECT 'safeguarding_training', calendar_year, safeguarding_trainings::BIGINT FROM safeguarding_training
) published(view_name, calendar_year, figure)
GROUP BY ALL
