-- uses: resolve_countries, assign_country_regions, reference_dimensions
WITH survivors AS (
    SELECT coalesce(iso_alpha3, normalized_key) AS business_key, *
    FROM resolve_countries
    QUALIFY iso_alpha3 IS NULL OR row_number() OVER (
        PARTITION BY iso_alpha3
        ORDER BY coalesce(list_position(['OVERRIDE', 'EXACT', 'FUZZY'], match_method), 4),
                 match_confidence DESC, normalized_key) = 1
)
SELECT row_number() OVER (ORDER BY business_key, iso_alpha3 IS NULL) AS country_key, business_key, iso_alpha3,
       country_name_display, coalesce(member_key, -1) AS geography_key, coalesce(member_name, 'UNKNOWN') AS region_code,
       if(member_key IS NULL, 'Unknown / Unresolved', description) AS region_name,
       match_method, match_confidence, match_status, source_systems
FROM survivors
LEFT JOIN (SELECT DISTINCT iso_alpha3, canonical_region_code FROM assign_country_regions) USING (iso_alpha3)
LEFT JOIN reference_dimensions
    ON dimension_name = 'dim_geography' AND member_key > 0 AND member_name = canonical_region_code
UNION ALL
SELECT -1, 'UNKNOWN', NULL, 'Unknown / Unresolved', -1, 'UNKNOWN', 'Unknown / Unresolved',
       'NONE', NULL, 'CONFIRMED', NULL
