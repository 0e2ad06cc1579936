-- uses: fact_health_service, calendar, dim_country, organisation_names, reference_dimensions
FROM fact_health_service
JOIN calendar USING (date_key)
JOIN dim_country USING (country_key)
JOIN organisation_names USING (ma_key)
JOIN reference_dimensions ON dimension_name = 'dim_service_type' AND member_key = service_type_key
