-- uses: budget_grains
WITH sides AS (
    SELECT budget_split, struct_pack(entity_code_num, reporting_year, project_name) AS project,
           sum(budget_amount) AS budget, sum(actual_amount) AS actual
    FROM budget_grains GROUP BY ALL
)
SELECT unnest(coalesce(f.project, e.project)), f.budget AS focus_budget, e.budget AS expense_budget,
       f.actual AS focus_actual, e.actual AS expense_actual,
       CASE WHEN e.budget IS NULL THEN 'ONLY_FOCUS_AREA' WHEN f.budget IS NULL THEN 'ONLY_EXPENSE'
            WHEN abs(f.budget - e.budget) > 1 OR abs(f.actual - e.actual) > 1 THEN 'MISMATCH' END AS finding
FROM (FROM sides WHERE budget_split = 'FOCUS_AREA') f
FULL JOIN (FROM sides WHERE budget_split = 'EXPENSE') e ON f.project IS NOT DISTINCT FROM e.project
WHERE finding IS NOT NULL
