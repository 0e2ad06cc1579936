-- uses: dated_budgets
SELECT calendar_year, region_name, ma_uin, affiliate_name,
       member_name AS focus_area_name, parent_name AS strategic_priority_name, is_advocacy, is_youth_related,
       sum(budget) AS budget_amount, sum(actual) AS actual_amount, sum(actual) - sum(budget) AS variance_amount,
       sum(actual) / nullif(sum(budget), 0)::DOUBLE AS utilisation_ratio
FROM dated_budgets WHERE budget_split = 'FOCUS_AREA' GROUP BY ALL
