-- uses: fact_response, response_counts, reference_dimensions
SELECT response_key, member_key AS service_type_key, date_key, ma_key, country_key, disaster_key, funding_key,
       service_count
FROM fact_response
JOIN response_counts USING (response_key)
JOIN ref_lists ON list_name = 'service_type' AND conforms_to_humanitarian = counted
JOIN reference_dimensions ON dimension_name = 'dim_service_type' AND member_key > 0 AND member_name = entry_key
WHERE NOT regexp_matches(counted, '^(male|female|nonbinary)_')
