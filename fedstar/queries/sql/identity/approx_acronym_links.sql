-- uses: place_mentions, newest_records
-- DuckDB compares bytes, so other characters are first mapped to the capitals that lower-casing has freed.
WITH pairs AS (
    SELECT used.ma_acronym, entity_code_num, plan.ma_acronym AS plan_acronym,
           lower(used.ma_acronym) AS a, lower(plan.ma_acronym) AS b,
           if(strlen(a || b) = length(a || b), '',
              array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '')) AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT ma_acronym FROM place_mentions EXCEPT SELECT ma_acronym FROM newest_records) used, newest_records plan
    WHERE used.ma_acronym <> 'FEDSEC'
)
SELECT ma_acronym, entity_code_num, plan_acronym,
       floor(100 * jaro_winkler_similarity(translate(a, wide, narrow), translate(b, wide, narrow)) + 1e-9)::INT AS score
FROM pairs
WHERE score >= 90
