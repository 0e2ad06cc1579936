-- uses: fact_training, calendar, dim_country, reference_dimensions, observed_dimensions
SELECT calendar_year, region_name, country_name_display, t.member_name AS training_topic_name, is_safeguarding,
       f.member_name AS funding_name, conducted_by, training_count, people_trained
FROM fact_training
JOIN calendar USING (date_key)
JOIN dim_country USING (country_key)
JOIN reference_dimensions t ON t.dimension_name = 'dim_training_topic' AND t.member_key = training_topic_key
JOIN observed_dimensions f ON f.dimension_name = 'dim_funding' AND f.member_key = funding_key
