-- uses: dated_responses, fact_response_gender
SELECT calendar_year, region_name, country_name_display, ['Male', 'Female', 'Non-Binary'][gender_key] AS gender,
       ['Clinical Service', 'Awareness Session'][service_mode_key] AS service_mode, service_count
FROM fact_response_gender JOIN dated_responses USING (response_key)
