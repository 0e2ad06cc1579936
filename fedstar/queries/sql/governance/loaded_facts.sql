-- uses: fact_budget_focus_area, fact_budget_expense, fact_income, fact_health_service, fact_cyp
-- uses: fact_client_profile, fact_response, fact_training
SELECT 'Budget - Focus Area' AS subject_area, 'Budget Focus Area' AS layer, * FROM fact_budget_focus_area
UNION ALL BY NAME SELECT 'Budget - Expense' AS subject_area, 'Budget Expense' AS layer, * FROM fact_budget_expense
UNION ALL BY NAME SELECT 'MA Income' AS subject_area, 'MA Income' AS layer, * FROM fact_income
UNION ALL BY NAME SELECT 'DHIS - SRH Service' AS subject_area, 'DHIS Service' AS layer, * FROM fact_health_service
UNION ALL BY NAME SELECT 'DHIS - CYP' AS subject_area, 'DHIS CYP' AS layer, * FROM fact_cyp
UNION ALL BY NAME SELECT 'DHIS - Clients Totals' AS subject_area, 'Client Profile' AS layer, * FROM fact_client_profile
UNION ALL BY NAME
SELECT 'Humanitarian - Response' AS subject_area, 'Humanitarian Response' AS layer, * FROM fact_response
UNION ALL BY NAME
SELECT 'Humanitarian - Training' AS subject_area, 'Humanitarian Training' AS layer, * FROM fact_training
