-- uses: reference_dimensions, dim_country, dim_organisation
SELECT row_number() OVER (ORDER BY user_email, function_role, u.region_code, country_iso3, u.ma_uin, access_level)
           AS access_key,
       user_email, g.member_key AS geography_key, c.country_key, o.ma_key, function_role, access_level,
       NOT coalesce((u.region_code <> '' AND g.member_key IS NULL) OR (country_iso3 <> '' AND c.country_key IS NULL)
                    OR (u.ma_uin <> '' AND o.ma_key IS NULL), false) AS is_active
FROM ref_user_access u
LEFT JOIN reference_dimensions g ON dimension_name = 'dim_geography' AND member_name = nullif(u.region_code, '')
LEFT JOIN dim_country c ON iso_alpha3 = nullif(country_iso3, '')
LEFT JOIN dim_organisation o ON o.ma_uin = u.ma_uin
