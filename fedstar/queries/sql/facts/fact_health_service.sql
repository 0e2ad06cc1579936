-- uses: keyed_health_values, reference_dimensions
SELECT source_file, source_row_number, date_key, country_key, ma_key,
       member_key AS service_type_key, metric_value AS service_count
FROM keyed_health_values
JOIN reference_dimensions ON dimension_name = 'dim_service_type' AND source_domain = 'DHIS' AND member_name = data_name
WHERE source_sheet = 'SRH' AND metric_value IS NOT NULL
