-- uses: stage_responses, resolve_countries, resolve_regions, assign_country_regions, link_acronyms
-- uses: resolve_organisations
WITH identified AS (
    SELECT source_row_number AS response_key, iso_alpha3 AS country_iso3, country_name_display,
           own.canonical_region_code AS observed_region_code, assigned.canonical_region_code,
           if(upper(member_association) = 'FEDSEC', 'FEDSEC', resolved_ma_key) AS resolved_ma_key
    FROM stage_responses
    LEFT JOIN resolve_countries ON normalized_key = upper(country)
    LEFT JOIN resolve_regions own ON source_system = 'HUMANITARIAN' AND raw_region_code = upper(region)
    LEFT JOIN (SELECT DISTINCT iso_alpha3, canonical_region_code FROM assign_country_regions) assigned
        USING (iso_alpha3)
    LEFT JOIN link_acronyms ON ma_acronym = upper(member_association)
)
SELECT identified.*,
       CASE WHEN observed_region_code <> canonical_region_code THEN 'RG-02'
            WHEN o.severity = 'REJECT' THEN 'MA-02' END AS reject_rule,
       if(reject_rule IS NULL, 'CONFIRMED', 'REJECT') AS severity,
       CASE reject_rule WHEN 'RG-02' THEN 'RG-02: region conflict for this country/source'
                        WHEN 'MA-02' THEN 'MA-02: member association flagged multi-country' END AS review_note
FROM identified LEFT JOIN resolve_organisations o USING (resolved_ma_key)
