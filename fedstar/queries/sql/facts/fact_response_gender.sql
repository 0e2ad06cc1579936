-- uses: fact_response, response_counts
SELECT response_key,
       list_position(['male', 'female', 'nonbinary'], split_part(counted, '_', 1))::BIGINT AS gender_key,
       if(counted LIKE '%clinical_services', 1, 2)::BIGINT AS service_mode_key,
       date_key, ma_key, country_key, disaster_key, service_count
FROM fact_response JOIN response_counts USING (response_key)
WHERE gender_key > 0
