-- uses: listed_points, dim_organisation
SELECT name AS ma_name_reference, country_reference, sample_location_city, latitude, longitude, ma_key, ma_uin,
       affiliate_name AS matched_affiliate_name, if(ma_key IS NULL, 'NEEDS_REVIEW', 'MATCHED') AS match_status
FROM listed_points
LEFT JOIN dim_organisation ON org_type = 'Member Association'
    AND (contains(lower(name), lower(affiliate_name)) OR contains(lower(affiliate_name), lower(name)))
QUALIFY row_number() OVER (PARTITION BY name ORDER BY ma_key) = 1
