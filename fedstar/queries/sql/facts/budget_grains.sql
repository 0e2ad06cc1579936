-- uses: budget_lines
SELECT budget_split, entity_code_num, reporting_year, project_name, heading,
       coalesce(sum(budget_amount), 0) AS budget_amount, coalesce(sum(actual_amount), 0) AS actual_amount,
       count(*) AS src_line_count, max(source_file) AS source_file,
       count(*) FILTER (budget_amount < 0 OR actual_amount < 0) > 0 AS has_negative_amount,
       count(budget_amount) + count(actual_amount) < 2 * count(*) AS has_null_amount
FROM budget_lines GROUP BY ALL
