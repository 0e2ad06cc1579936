-- uses: dim_organisation, match_locations
SELECT row_number() OVER (ORDER BY ma_key) AS service_point_key,
       coalesce(affiliate_name, o.ma_uin) || ' (HQ)' AS service_point_name, 'MA HQ' AS service_point_type,
       latitude, longitude, if(latitude IS NULL, 'PLACEHOLDER', 'SYNTHETIC_ILLUSTRATIVE') AS coordinate_source,
       true AS is_active, ma_key, o.ma_uin, affiliate_name,
       home_country_key AS country_key, home_country_name AS country_name, region_code, region_name
FROM dim_organisation o
LEFT JOIN (FROM match_locations QUALIFY row_number() OVER (PARTITION BY ma_key ORDER BY ma_name_reference) = 1)
    USING (ma_key)
WHERE org_type = 'Member Association'
UNION ALL
SELECT -1, 'Unknown / Unresolved', NULL, NULL, NULL, 'PLACEHOLDER', false, ma_key, ma_uin, affiliate_name,
       home_country_key, home_country_name, region_code, region_name
FROM dim_organisation WHERE ma_key = -1
