-- uses: stage_budget_focus_area, stage_budget_expense
SELECT 'FOCUS_AREA' AS budget_split, focus_area AS heading, * FROM stage_budget_focus_area
UNION ALL BY NAME
SELECT 'EXPENSE' AS budget_split, expense_category AS heading, * FROM stage_budget_expense
