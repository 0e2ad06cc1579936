-- uses: fact_budget_focus_area, fact_budget_expense, fact_income, fact_health_service, fact_cyp, fact_client_profile
-- uses: fact_response, fact_response_service, fact_response_gender, fact_training, calendar, dim_organisation
-- uses: dim_country, dim_project, observed_dimensions, reference_dimensions, role_scoped_budget
WITH facts AS (
    SELECT row_number() OVER () AS fact_row, 1 AS one,
           coalesce(federation_income, 0) + coalesce(international_income, 0) + coalesce(local_income, 0) AS income,
           actual_amount - budget_amount AS variance, *
    FROM (SELECT 'focus' AS fact, * FROM fact_budget_focus_area
          UNION ALL BY NAME SELECT 'expense' AS fact, * FROM fact_budget_expense
          UNION ALL BY NAME SELECT 'income' AS fact, * FROM fact_income
          UNION ALL BY NAME SELECT 'service' AS fact, * FROM fact_health_service
          UNION ALL BY NAME SELECT 'cyp' AS fact, * FROM fact_cyp
          UNION ALL BY NAME SELECT 'client' AS fact, * FROM fact_client_profile
          UNION ALL BY NAME SELECT 'response' AS fact, * FROM fact_response
          UNION ALL BY NAME SELECT 'response service' AS fact, * FROM fact_response_service
          UNION ALL BY NAME SELECT 'response gender' AS fact, * FROM fact_response_gender
          UNION ALL BY NAME SELECT 'training' AS fact, * FROM fact_training)
), formulas(fact, metric_name, summed, divisor) AS (VALUES
    ('focus', 'total_budget', 'budget_amount', NULL), ('focus', 'total_actual', 'actual_amount', NULL),
    ('focus', 'budget_variance', 'variance', NULL),
    ('focus', 'budget_utilisation_rate', 'actual_amount', 'budget_amount'),
    ('expense', 'total_budget_by_category', 'budget_amount', NULL),
    ('expense', 'total_actual_by_category', 'actual_amount', NULL), ('expense', 'category_variance', 'variance', NULL),
    ('expense', 'category_utilisation_rate', 'actual_amount', 'budget_amount'),
    ('income', 'total_federation_income', 'federation_income', NULL),
    ('income', 'total_international_income', 'international_income', NULL),
    ('income', 'total_local_income', 'local_income', NULL), ('income', 'total_income', 'income', NULL),
    ('income', 'self_sufficiency_ratio', 'local_income', 'income'),
    ('income', 'federation_dependency_ratio', 'federation_income', 'income'),
    ('service', 'services_delivered', 'service_count', NULL), ('cyp', 'cyp_achieved', 'cyp_value', NULL),
    ('client', 'total_clients_reached', 'total_clients', NULL), ('client', 'female_clients', 'female_clients', NULL),
    ('client', 'adolescent_clients', 'clients_10_19', NULL), ('client', 'youth_clients', 'clients_10_24', NULL),
    ('client', 'poor_vulnerable_clients', 'poor_vulnerable_clients', NULL),
    ('client', 'youth_srh_services', 'srh_sr_0_24', NULL), ('client', 'total_srh_services', 'srh_sr_total', NULL),
    ('client', 'youth_service_share', 'srh_sr_0_24', 'srh_sr_total'),
    ('client', 'female_client_share', 'female_clients', 'total_clients'),
    ('client', 'poor_vulnerable_share', 'poor_vulnerable_clients', 'total_clients'),
    ('client', 'service_delivery_points', 'sdp_count', NULL),
    ('response', 'total_grant_usd', 'grant_usd', NULL), ('response', 'people_reached', 'actual_people_reached', NULL),
    ('response', 'people_targeted', 'proposed_people_reach', NULL),
    ('response', 'people_affected', 'est_people_affected_alert', NULL),
    ('response', 'reach_achievement_rate', 'actual_people_reached', 'proposed_people_reach'),
    ('response', 'cost_per_person_reached', 'grant_usd', 'actual_people_reached'),
    ('response', 'humanitarian_cyps', 'cyps', NULL),
    ('response', 'pregnancies_averted', 'unintended_pregnancies_averted', NULL),
    ('response', 'maternal_deaths_averted', 'maternal_deaths_averted', NULL),
    ('response', 'deliveries_conducted', 'deliveries_conducted', NULL),
    ('response', 'clean_delivery_kits', 'clean_delivery_kits', NULL),
    ('response', 'dignity_kits', 'dignity_hygiene_kits', NULL), ('response', 'response_count', 'one', NULL),
    ('response service', 'humanitarian_services_delivered', 'service_count', NULL),
    ('response gender', 'services_by_gender', 'service_count', NULL),
    ('training', 'trainings_delivered', 'training_count', NULL),
    ('training', 'total_people_trained', 'people_trained', NULL)
), members AS (
    FROM observed_dimensions UNION ALL BY NAME FROM reference_dimensions
), described(key_name, member, texts) AS (
    SELECT 'date_key', date_key, MAP {'reporting_year': calendar_year::TEXT, 'full_date': full_date::TEXT} FROM calendar
    UNION ALL
    SELECT 'ma_key', ma_key,
           MAP {'ma_uin': ma_uin, 'ma_acronym': ma_acronym, 'org_type': org_type,
                'affiliate_name': coalesce(affiliate_name, ma_acronym, ma_uin),
                'has_business_plan': has_business_plan::TEXT, 'home_country_name': home_country_name,
                'home_region_code': region_code, 'home_region_name': region_name}
    FROM dim_organisation
    UNION ALL
    SELECT 'country_key', country_key,
           MAP {'country_name': country_name_display, 'iso_code': iso_alpha3, 'region_code': region_code,
                'country_data_quality_status': match_status, 'region_name': region_name}
    FROM dim_country
    UNION ALL
    SELECT 'project_key', project_key, MAP {'project_name': project_name} FROM dim_project
    UNION ALL
    SELECT regexp_replace(dimension_name, '^dim_(contraceptive_)?', '') || '_key', member_key, CASE dimension_name
        WHEN 'dim_focus_area' THEN MAP {'focus_area_name': member_name, 'strategic_priority': parent_name,
                                        'is_advocacy': is_advocacy::TEXT, 'is_youth_related': is_youth_related::TEXT}
        WHEN 'dim_expense_category' THEN MAP {'expense_category_name': member_name, 'is_commodity': is_commodity::TEXT}
        WHEN 'dim_disaster' THEN MAP {'disaster_sub_category': member_name, 'disaster_category': parent_name,
                                      'displacement_context': displacement_context::TEXT}
        WHEN 'dim_funding' THEN MAP {'funding_name': member_name}
        WHEN 'dim_service_type' THEN MAP {'service_type_name': member_name, 'service_group': description,
                                          'is_srh': is_srh::TEXT, 'is_sgbv': is_sgbv::TEXT,
                                          'is_rollup_total': is_total_rollup::TEXT}
        WHEN 'dim_contraceptive_method' THEN MAP {'method_name': member_name, 'method_category': description,
                                                  'is_rollup_total': is_total_rollup::TEXT}
        WHEN 'dim_training_topic' THEN MAP {'training_topic_name': member_name,
                                            'is_safeguarding': is_safeguarding::TEXT,
                                            'is_youth_related': is_youth_related::TEXT}
        ELSE MAP {dimension_name[5:]: member_name} END
    FROM members
), attributes AS (
    SELECT fact, fact_row, unnest(map_keys(texts)) AS attribute, unnest(map_values(texts)) AS text
    FROM (UNPIVOT (SELECT fact, fact_row, COLUMNS('_key$') FROM facts)
          ON COLUMNS('_key$') INTO NAME key_name VALUE member)
    JOIN described USING (key_name, member)
    UNION ALL
    SELECT fact, fact_row, 'conducted_by', conducted_by FROM facts WHERE fact = 'training'
), asked AS (
    SELECT request_id, any_value(fact) AS fact, role_name, coalesce(filters, []) AS wanted,
           list_filter(coalesce(group_by, []), lambda name, n: list_position(group_by, name) = n) AS grouped
    FROM metric_requests, unnest(metrics) named(metric_name) LEFT JOIN formulas USING (metric_name)
    GROUP BY request_id, role_name, filters, group_by
    HAVING count(DISTINCT fact) = 1 AND count(fact) = count(*)
), counted AS (
    SELECT request_id, fact_row, date_key, list_transform(grouped, lambda name: texts[name]) AS group_values
    FROM asked
    JOIN facts USING (fact)
    JOIN (SELECT fact_row, map_from_entries(list((attribute, text))) AS texts FROM attributes GROUP BY 1)
        USING (fact_row)
    WHERE date_key != -1
      AND len([1 FOR name IN grouped || [f.attribute FOR f IN wanted] IF map_contains(texts, name) IS NOT TRUE]) = 0
      AND list_has_all([f.attribute FOR f IN wanted IF texts[f.attribute] IS NOT DISTINCT FROM f.value],
                       [f.attribute FOR f IN wanted])
      AND (role_name IS NULL OR [role_name, texts['ma_uin']] IN (SELECT [role_name, ma_uin] FROM role_scoped_budget))
      AND (NOT map_contains(texts, 'is_rollup_total') OR texts['is_rollup_total'] = 'false'
           OR list_has_any(grouped, ['service_type_name', 'method_name', 'is_rollup_total']))
), figures AS (
    SELECT request_id, group_values, metric_name, summed, divisor, to_json(facts) AS cells,
           counted.date_key = max(counted.date_key) OVER (PARTITION BY request_id, group_values) AS is_latest
    FROM counted JOIN facts USING (fact_row) JOIN metric_requests USING (request_id) JOIN formulas USING (fact)
    WHERE list_contains(metrics, metric_name)
)
SELECT request_id, group_values, metric_name,
       sum((cells ->> summed)::DECIMAL(30, 2)) FILTER (is_latest OR summed != 'sdp_count')::DOUBLE
           / if(divisor IS NULL, 1, nullif(sum((cells ->> divisor)::DECIMAL(30, 2)), 0))::DOUBLE AS metric_value
FROM figures GROUP BY request_id, group_values, metric_name, divisor
