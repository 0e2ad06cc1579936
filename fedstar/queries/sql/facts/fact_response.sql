-- uses: stage_responses, classify_responses, year_ends, calendar, dim_organisation, dim_country, observed_dimensions
SELECT response_key, coalesce(y.date_key, -1) AS date_key, coalesce(began.date_key, -1) AS start_date_key,
       coalesce(ended.date_key, -1) AS end_date_key, coalesce(ma_key, -1) AS ma_key,
       coalesce(country_key, -1) AS country_key, coalesce(d.member_key, -1) AS disaster_key,
       coalesce(f.member_key, -1) AS funding_key,
       grant_usd, proposed_people_reach, actual_people_reached, people_affected_alert, est_people_affected_alert,
       deliveries_conducted, clean_delivery_kits, dignity_hygiene_kits, cyps, unintended_pregnancies_averted,
       maternal_deaths_averted, trainings_conducted, source_file
FROM stage_responses
JOIN classify_responses r ON response_key = source_row_number
LEFT JOIN year_ends y USING (reporting_year)
LEFT JOIN calendar began ON began.full_date = start_date
LEFT JOIN calendar ended ON ended.full_date = end_date
LEFT JOIN dim_organisation o ON ma_key > 0 AND o.resolved_ma_key = r.resolved_ma_key
LEFT JOIN dim_country ON iso_alpha3 = country_iso3
LEFT JOIN observed_dimensions d ON d.dimension_name = 'dim_disaster' AND d.member_key > 0
    AND d.member_name = sub_category AND d.parent_name IS NOT DISTINCT FROM disasters_category
LEFT JOIN observed_dimensions f ON f.dimension_name = 'dim_funding' AND f.member_key > 0 AND f.member_name = funding
WHERE severity = 'CONFIRMED'
