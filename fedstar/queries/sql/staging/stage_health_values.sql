SELECT source_row_number, source_file, source_sheet, load_batch_id, load_ts,
       try_cast(regexp_extract(year,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4, 0))::INT AS reporting_year,
       nullif(trim(data_name, ' '), '') AS data_name,
       nullif(trim(country_name, ' '), '') AS country_name,
       try_cast(regexp_extract(metric_value,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 2)) AS metric_value
FROM raw_dhis_values
