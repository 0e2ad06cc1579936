-- uses: dated_budgets
SELECT calendar_year, affiliate_name, member_name AS focus_area_name,
       sum(budget) AS total_budget, sum(actual) AS total_actual,
       sum(actual) / nullif(sum(budget), 0)::DOUBLE AS budget_utilisation_rate
FROM dated_budgets
WHERE budget_split = 'FOCUS_AREA' AND is_youth_related
  AND home_country_name = 'Velmora' AND calendar_year IN (2024, 2025)
GROUP BY ALL
