-- uses: place_mentions, resolve_countries, resolve_regions
WITH observed AS (
    SELECT iso_alpha3, source_system AS observed_source, canonical_region_code AS observed_region_code,
           country_name_display, canonical_region_name AS region_name
    FROM place_mentions
    JOIN resolve_countries USING (normalized_key)
    JOIN resolve_regions USING (source_system, raw_region_code)
    WHERE iso_alpha3 IS NOT NULL AND canonical_region_code IS NOT NULL
), winners AS (
    SELECT iso_alpha3, observed_region_code AS canonical_region_code, region_name AS canonical_region_name,
           observed_source AS canonical_source
    FROM observed
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (
        PARTITION BY iso_alpha3
        ORDER BY list_position(['BP', 'DHIS', 'HUMANITARIAN', 'TRAINING'], observed_source),
                 count(*) DESC, observed_region_code) = 1
)
SELECT row_number() OVER (ORDER BY iso_alpha3, observed_source, observed_region_code, country_name_display)
           AS assignment_key,
       *, observed_region_code <> canonical_region_code AS is_conflicting,
       if(is_conflicting, 'NEEDS_REVIEW', 'CONFIRMED') AS assignment_status,
       if(is_conflicting, 'REJECT', 'CONFIRMED') AS severity,
       if(is_conflicting, format('{} places this country in {}, but {} decides for {}.',
          observed_source, observed_region_code, canonical_source, canonical_region_code), NULL) AS review_note
FROM (SELECT DISTINCT * EXCLUDE (region_name) FROM observed) JOIN winners USING (iso_alpha3)
