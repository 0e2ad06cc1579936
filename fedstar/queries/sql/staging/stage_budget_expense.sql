SELECT source_row_number, source_file, source_sheet, load_batch_id, load_ts,
       nullif(trim(entity_code, ' '), '') AS entity_code,
       upper(nullif(trim(split_part(entity_code, '(', 1), ' '), '')) AS ma_acronym,
       coalesce(nullif(regexp_extract(entity_code, '\(([0-9]+)\)', 1), ''),
                nullif(regexp_extract(entity_code, '[0-9]+'), '')) AS entity_code_num,
       try_cast(regexp_extract(year,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4, 0))::INT AS reporting_year,
       nullif(trim(project_name, ' '), '') AS project_name,
       nullif(trim(expense_category, ' '), '') AS expense_category,
       try_cast(regexp_extract(COLUMNS('_amount$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 2))
FROM raw_budget_expense
