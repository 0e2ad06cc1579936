-- uses: fact_client_profile, calendar, dim_country, organisation_names
FROM fact_client_profile
JOIN calendar USING (date_key)
JOIN dim_country USING (country_key)
JOIN organisation_names USING (ma_key)
