-- uses: budget_grains, year_ends, dim_organisation, dim_project, observed_dimensions
SELECT entity_code_num, reporting_year, coalesce(date_key, -1) AS date_key, coalesce(ma_key, -1) AS ma_key,
       coalesce(project_key, -1) AS project_key, coalesce(member_key, -1) AS expense_category_key,
       budget_amount, actual_amount, src_line_count, source_file, has_negative_amount, has_null_amount
FROM budget_grains
LEFT JOIN year_ends USING (reporting_year)
LEFT JOIN dim_organisation USING (entity_code_num)
LEFT JOIN (FROM dim_project WHERE project_key > 0) USING (project_name)
LEFT JOIN observed_dimensions ON dimension_name = 'dim_expense_category' AND member_key > 0 AND member_name = heading
WHERE budget_split = 'EXPENSE'
