-- uses: dim_organisation_incremental, dim_country_incremental
SELECT o.*, iso_alpha3 AS home_country_iso3, country_name_display AS home_country_name, region_code, region_name
FROM dim_organisation_incremental o JOIN dim_country_incremental ON country_key = home_country_key
