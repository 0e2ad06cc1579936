-- uses: stage_budget_focus_area, stage_budget_expense, stage_responses, stage_training
WITH seen AS (
    SELECT 'dim_focus_area' AS dimension_name, focus_area AS member_name, max(strategic_priority) AS parent_name,
           lower(focus_area) LIKE '%advocacy%' AS is_advocacy,
           regexp_matches(lower(focus_area), 'cse|youth') AS is_youth_related
    FROM stage_budget_focus_area GROUP BY focus_area
    UNION ALL BY NAME
    SELECT DISTINCT 'dim_expense_category' AS dimension_name, expense_category AS member_name,
           expense_category = 'Commodities' AS is_commodity
    FROM stage_budget_expense
    UNION ALL BY NAME
    SELECT DISTINCT 'dim_disaster' AS dimension_name, sub_category AS member_name, disasters_category AS parent_name,
           sub_category IN ('Conflict', 'Displacement/Migration', 'Protracted') AS displacement_context
    FROM stage_responses
    UNION ALL BY NAME
    SELECT 'dim_funding' AS dimension_name, funding AS member_name
    FROM (SELECT funding FROM stage_responses UNION SELECT funding FROM stage_training)
)
SELECT dimension_name,
       row_number() OVER (PARTITION BY dimension_name
                          ORDER BY if(dimension_name = 'dim_disaster', parent_name, NULL), member_name) AS member_key,
       * EXCLUDE (dimension_name)
FROM seen WHERE member_name IS NOT NULL
UNION ALL BY NAME
SELECT dimension_name, -1 AS member_key, 'Unknown / Unresolved' AS member_name,
       if(dimension_name = 'dim_disaster', 'Unknown / Unresolved', NULL) AS parent_name
FROM (VALUES ('dim_focus_area'), ('dim_expense_category'), ('dim_disaster'), ('dim_funding')) names(dimension_name)
