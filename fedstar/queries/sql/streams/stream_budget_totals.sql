-- uses: stage_budget_expense
SELECT entity_code_num, reporting_year, expense_category, coalesce(sum(budget_amount), 0) AS budget_amount,
       coalesce(sum(actual_amount), 0) AS actual_amount, count(*) AS src_line_count, max(load_ts) AS last_load_ts
FROM stage_budget_expense GROUP BY ALL
