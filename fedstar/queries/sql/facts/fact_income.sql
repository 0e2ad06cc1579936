-- uses: stage_income, year_ends, dim_organisation
SELECT source_file, source_sheet, source_row_number, coalesce(date_key, -1) AS date_key, coalesce(ma_key, -1) AS ma_key,
       reporting_year, federation_income, international_income, local_income
FROM stage_income LEFT JOIN year_ends USING (reporting_year) LEFT JOIN dim_organisation USING (entity_code_num)
