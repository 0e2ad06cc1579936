-- uses: resolve_organisations, dim_country
WITH members AS (
    SELECT row_number() OVER (ORDER BY resolved_ma_key) AS ma_key,
           printf('MA-%04d', if(resolved_ma_key = 'FEDSEC', 0,
               row_number() OVER (PARTITION BY resolved_ma_key = 'FEDSEC' ORDER BY resolved_ma_key))) AS ma_uin,
           coalesce((SELECT country_key FROM dim_country WHERE iso_alpha3 = home_country_iso3), -1) AS home_country_key,
           *
    FROM resolve_organisations WHERE severity <> 'REJECT'
    UNION ALL BY NAME
    SELECT -1 AS ma_key, '-1' AS resolved_ma_key, 'MA-UNKNOWN' AS ma_uin, 'Unknown' AS org_type,
           'Unknown / Unresolved' AS affiliate_name, -1 AS home_country_key, false AS has_business_plan,
           'NONE' AS match_method, 'CONFIRMED' AS match_status
)
SELECT ma_key, resolved_ma_key, ma_uin, org_type, entity_code_num, ma_acronym, affiliate_name, organisation_name_en,
       has_business_plan, m.source_systems, m.match_method, m.match_confidence, m.match_status, home_country_key,
       iso_alpha3 AS home_country_iso3, country_name_display AS home_country_name, region_code, region_name
FROM members m JOIN dim_country ON country_key = home_country_key
