-- uses: country_spellings, fuzzy_country_candidates
WITH tiered AS (
    SELECT s.normalized_key, raw_country_string, source_systems, f.score,
           CASE WHEN decision_id IS NOT NULL THEN 'HUMAN_DECISION' WHEN override_key IS NOT NULL THEN 'OVERRIDE'
                WHEN exact_code IS NOT NULL THEN 'EXACT' WHEN f.score >= 90 THEN 'FUZZY' ELSE 'NONE' END AS method,
           CASE method WHEN 'HUMAN_DECISION' THEN resolved_value WHEN 'OVERRIDE' THEN o.iso_alpha3
                       WHEN 'EXACT' THEN exact_code WHEN 'FUZZY' THEN f.iso_alpha3 END AS code,
           CASE method WHEN 'OVERRIDE' THEN o.country_name_display END AS override_name
    FROM country_spellings s
    LEFT JOIN ref_lists o ON o.list_name = 'override' AND o.entry_key = s.override_key
    LEFT JOIN fuzzy_country_candidates f ON f.normalized_key = s.normalized_key AND f.candidate_rank = 1
)
SELECT normalized_key, raw_country_string, source_systems, code AS iso_alpha3,
       coalesce(override_name, c.country_name_common, c.country_name_iso_official, raw_country_string)
           AS country_name_display,
       method AS match_method, score AS match_confidence,
       if(method = 'NONE', 'NEEDS_REVIEW', 'CONFIRMED') AS match_status
FROM tiered LEFT JOIN ref_lists c ON c.list_name = 'country' AND c.entry_key = code
