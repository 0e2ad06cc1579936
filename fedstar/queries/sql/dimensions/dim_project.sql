-- uses: stage_budget_focus_area, stage_budget_expense
SELECT row_number() OVER (ORDER BY project_name) AS project_key, project_name
FROM (SELECT project_name FROM stage_budget_focus_area UNION SELECT project_name FROM stage_budget_expense)
WHERE project_name IS NOT NULL
UNION ALL SELECT -1, 'Unknown / Unresolved'
