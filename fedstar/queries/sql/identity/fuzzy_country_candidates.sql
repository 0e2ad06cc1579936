-- uses: country_spellings
-- DuckDB compares bytes, so other characters are first mapped to the capitals that lower-casing has freed.
WITH pairs AS (
    SELECT normalized_key, entry_key, lower(normalized_key) AS a, lower(trim(name, ' ')) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM country_spellings,
         (SELECT entry_key, unnest([country_name_iso_official, country_name_common]) AS name
          FROM ref_lists WHERE list_name = 'country')
    WHERE coalesce(decision_id, override_key, exact_code) IS NULL AND b <> ''
), scores AS (
    SELECT normalized_key, entry_key,
           max(floor(100 * jaro_winkler_similarity(translate(a, wide, narrow), translate(b, wide, narrow)) + 1e-9))::INT
               AS score
    FROM pairs GROUP BY ALL
)
SELECT normalized_key,
       row_number() OVER (PARTITION BY normalized_key ORDER BY score DESC, entry_key)::INT AS candidate_rank,
       entry_key AS iso_alpha3, score
FROM scores
QUALIFY candidate_rank <= 3
