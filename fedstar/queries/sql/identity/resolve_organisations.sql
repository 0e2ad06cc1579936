-- uses: plan_organisations, link_acronyms, current_decisions
WITH linked AS (
    SELECT resolved_ma_key AS entity_code_num, string_agg(DISTINCT source, ',' ORDER BY source) AS sources,
           bool_and(match_method = 'FUZZY') AS all_fuzzy, max(match_confidence) AS confidence
    FROM (SELECT *, unnest(string_split(source_systems, ',')) AS source FROM link_acronyms)
    WHERE match_method <> 'NONE'
    GROUP BY ALL
)
SELECT entity_code_num AS resolved_ma_key, entity_code_num, ma_acronym, affiliate_name, organisation_name_en,
       home_country_iso3, 'Member Association' AS org_type, true AS has_business_plan,
       concat_ws(',', 'BP', sources) AS source_systems, if(all_fuzzy, 'FUZZY', 'DETERMINISTIC') AS match_method,
       if(all_fuzzy, confidence, NULL) AS match_confidence, 'CONFIRMED' AS match_status, 'CONFIRMED' AS severity,
       NULL::VARCHAR AS review_note
FROM plan_organisations LEFT JOIN linked USING (entity_code_num)
UNION ALL
SELECT resolved_ma_key, NULL, ma_acronym, NULL, NULL, coalesce(resolved_value, countries_seen), 'Member Association',
       false, source_systems, if(decision_id IS NULL, 'NONE', 'HUMAN_DECISION'), NULL,
       if(decision_id IS NULL AND country_count > 1, 'NEEDS_REVIEW', 'CONFIRMED') AS status,
       if(status = 'CONFIRMED', 'CONFIRMED', 'REJECT'),
       if(status = 'CONFIRMED', NULL, 'Seen in ' || countries_seen || '; a steward must name its home country.')
FROM link_acronyms LEFT JOIN current_decisions ON decision_type = 'MA_HOME_COUNTRY' AND normalized_key = ma_acronym
WHERE match_method = 'NONE'
UNION ALL
SELECT 'FEDSEC', NULL, 'FEDSEC', 'Federation Secretariat', NULL, NULL, 'Secretariat', false, 'TRAINING', 'MANUAL',
       NULL, 'CONFIRMED', 'CONFIRMED', NULL
