-- uses: stage_health_values, year_ends, resolve_countries, dim_country, country_to_organisation, dim_organisation
SELECT v.*, r.iso_alpha3, coalesce(date_key, -1) AS date_key, coalesce(country_key, -1) AS country_key,
       coalesce(ma_key, -1) AS ma_key
FROM stage_health_values v
LEFT JOIN year_ends USING (reporting_year)
LEFT JOIN resolve_countries r ON normalized_key = upper(country_name)
LEFT JOIN dim_country c ON c.iso_alpha3 = r.iso_alpha3
LEFT JOIN country_to_organisation credited ON credited.home_country_iso3 = r.iso_alpha3
LEFT JOIN dim_organisation USING (resolved_ma_key)
