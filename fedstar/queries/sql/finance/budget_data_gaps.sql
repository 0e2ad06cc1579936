-- uses: budget_lines, dim_organisation
SELECT budget_split, reporting_year, if(ma_key IS NULL, 'Unknown / Unresolved', region_name) AS region_name,
       count(*) AS line_count, count(*) FILTER (is_gap) AS lines_without_figures,
       count(*) FILTER (is_gap) / count(*) AS gap_share,
       count(DISTINCT entity_code_num) FILTER (is_gap) AS organisations_affected
FROM (SELECT *, coalesce(budget_amount, actual_amount) IS NULL AS is_gap FROM budget_lines)
LEFT JOIN dim_organisation USING (entity_code_num)
GROUP BY 1, 2, 3
