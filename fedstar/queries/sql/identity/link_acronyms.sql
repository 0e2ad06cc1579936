-- uses: place_mentions, resolve_countries, newest_records, approx_acronym_links
WITH used AS (
    SELECT ma_acronym, string_agg(DISTINCT source_system, ',' ORDER BY source_system) AS source_systems,
           count(DISTINCT iso_alpha3) AS country_count,
           string_agg(DISTINCT iso_alpha3, ', ' ORDER BY iso_alpha3) AS countries_seen
    FROM place_mentions LEFT JOIN resolve_countries USING (normalized_key)
    WHERE ma_acronym <> 'FEDSEC'
    GROUP BY ma_acronym
), equal AS (
    SELECT *, coalesce((SELECT min(entity_code_num) FROM newest_records p WHERE p.ma_acronym = used.ma_acronym),
                       (SELECT entity_code_num FROM newest_records WHERE entity_code_num = used.ma_acronym)) AS entity
    FROM used
), closest AS (
    FROM approx_acronym_links
    QUALIFY row_number() OVER (PARTITION BY ma_acronym ORDER BY score DESC, entity_code_num) = 1
)
SELECT ma_acronym, coalesce(entity, entity_code_num, ma_acronym) AS resolved_ma_key,
       CASE WHEN entity IS NOT NULL THEN 'DETERMINISTIC' WHEN score IS NOT NULL THEN 'FUZZY' ELSE 'NONE' END
           AS match_method,
       if(match_method = 'FUZZY', score, NULL) AS match_confidence, source_systems, country_count, countries_seen
FROM equal LEFT JOIN closest USING (ma_acronym)
