-- uses: place_mentions, current_decisions
SELECT s.*, d.decision_id, d.resolved_value,
       (SELECT min(entry_key) FROM ref_lists
        WHERE list_name = 'override' AND upper(trim(entry_key, ' ')) = s.normalized_key) AS override_key,
       (SELECT min(entry_key) FROM ref_lists
        WHERE list_name = 'country' AND s.normalized_key IN (
            upper(trim(country_name_iso_official, ' ')), upper(trim(country_name_common, ' ')))) AS exact_code
FROM (
    SELECT normalized_key, min(spelling) AS raw_country_string,
           string_agg(DISTINCT tag, ',' ORDER BY tag) AS source_systems
    FROM place_mentions WHERE spelling IS NOT NULL GROUP BY ALL
) s
LEFT JOIN current_decisions d ON d.decision_type = 'COUNTRY' AND d.normalized_key = s.normalized_key
