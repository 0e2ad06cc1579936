-- uses: fact_response, calendar, dim_country, organisation_names, observed_dimensions
SELECT r.*, calendar_year, region_name, country_name_display, iso_alpha3, ma_uin, affiliate_name,
       d.parent_name AS disaster_category, d.member_name AS disaster_sub_category, d.displacement_context,
       f.member_name AS funding_name
FROM fact_response r
JOIN calendar USING (date_key)
JOIN dim_country USING (country_key)
JOIN organisation_names USING (ma_key)
JOIN observed_dimensions d ON d.dimension_name = 'dim_disaster' AND d.member_key = disaster_key
JOIN observed_dimensions f ON f.dimension_name = 'dim_funding' AND f.member_key = funding_key
