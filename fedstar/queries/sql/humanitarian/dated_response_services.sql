-- uses: dated_responses, fact_response_service, reference_dimensions
FROM (SELECT response_key, service_type_key, service_count FROM fact_response_service)
JOIN dated_responses USING (response_key)
JOIN reference_dimensions ON dimension_name = 'dim_service_type' AND member_key = service_type_key
