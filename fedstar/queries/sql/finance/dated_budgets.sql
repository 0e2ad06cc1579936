-- uses: fact_budget_focus_area, fact_budget_expense, calendar, dim_organisation, observed_dimensions
SELECT *
FROM (SELECT 'FOCUS_AREA' AS budget_split, 'dim_focus_area' AS dimension_name, focus_area_key AS member_key,
             date_key, ma_key, budget_amount AS budget, actual_amount AS actual
      FROM fact_budget_focus_area
      UNION ALL
      SELECT 'EXPENSE', 'dim_expense_category', expense_category_key, date_key, ma_key, budget_amount, actual_amount
      FROM fact_budget_expense)
JOIN calendar USING (date_key)
JOIN dim_organisation USING (ma_key)
JOIN observed_dimensions USING (dimension_name, member_key)
