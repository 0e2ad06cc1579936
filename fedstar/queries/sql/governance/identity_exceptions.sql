-- uses: resolve_countries, resolve_regions, assign_country_regions, resolve_organisations, match_locations
SELECT 'int_country_resolved' AS exception_source, 'CO-05' AS exception_type, raw_country_string AS subject,
       'match_method=NONE, confidence=' || match_confidence AS detail, 'WARN' AS severity, 'NEEDS_REVIEW' AS status,
       'No country is close to this spelling. Record a decision or add an override.' AS review_note
FROM resolve_countries WHERE match_method = 'NONE'
UNION ALL
SELECT 'int_region_resolved', 'RG-03', raw_region_code, 'source_system=' || source_system, 'WARN', 'NEEDS_REVIEW',
       'This is not a listed region. Correct it in the source.'
FROM resolve_regions WHERE match_method = 'NONE'
UNION ALL
SELECT 'int_country_region_assignment', 'RG-02', country_name_display,
       format('observed={}:{} vs canonical={} (from {})',
              observed_source, observed_region_code, canonical_region_code, canonical_source),
       'REJECT', 'NEEDS_REVIEW', review_note
FROM assign_country_regions WHERE is_conflicting
UNION ALL
SELECT 'int_ma_uin_resolved', 'MA-02', resolved_ma_key, 'org_type=Member Association', 'REJECT', 'NEEDS_REVIEW',
       'Seen in ' || home_country_iso3 || '. Its responses are held until a home country is named.'
FROM resolve_organisations WHERE severity = 'REJECT'
UNION ALL
SELECT 'int_ma_location_matched', 'GIS-01', ma_name_reference, 'country_reference=' || country_reference,
       'WARN', 'NEEDS_REVIEW', 'No association has a name like this, so the point is not on the map.'
FROM match_locations WHERE match_status = 'NEEDS_REVIEW'
