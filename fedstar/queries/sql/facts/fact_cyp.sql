-- uses: keyed_health_values, reference_dimensions
SELECT source_file, source_row_number, date_key, country_key, ma_key,
       member_key AS method_key, metric_value AS cyp_value
FROM keyed_health_values
JOIN reference_dimensions ON dimension_name = 'dim_contraceptive_method' AND member_key > 0 AND member_name = data_name
WHERE source_sheet = 'CYP' AND metric_value IS NOT NULL
