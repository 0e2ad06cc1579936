-- uses: resolve_countries
-- DuckDB compares bytes, so other characters are first mapped to the capitals that lower-casing has freed.
WITH RECURSIVE unresolved AS (
    SELECT normalized_key FROM resolve_countries WHERE match_method = 'NONE'
), pairs AS (
    SELECT x.normalized_key AS here, y.normalized_key AS there, lower(here) AS a, lower(there) AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '[^\x00-\x7f]')), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM unresolved x, unresolved y
), links AS MATERIALIZED (
    SELECT here, there FROM pairs
    WHERE floor(100 * jaro_winkler_similarity(translate(a, wide, narrow), translate(b, wide, narrow)) + 1e-9) >= 90
), reach(normalized_key, other) AS (
    SELECT normalized_key, normalized_key FROM unresolved
    UNION
    SELECT normalized_key, there FROM reach JOIN links ON here = other
)
SELECT normalized_key, min(other) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY ALL
