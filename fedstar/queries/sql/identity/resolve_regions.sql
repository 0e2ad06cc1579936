-- uses: place_mentions
SELECT DISTINCT source_system, raw_region_code,
       coalesce(same.entry_key, stripped.entry_key) AS canonical_region_code,
       if(same.entry_key IS NULL, stripped.region_name, same.region_name) AS canonical_region_name,
       CASE WHEN same.entry_key IS NOT NULL THEN 'EXACT' WHEN stripped.entry_key IS NOT NULL THEN 'NORMALIZED_STRIP_O'
            ELSE 'NONE' END AS match_method,
       if(match_method = 'NONE', 'NEEDS_REVIEW', 'CONFIRMED') AS match_status
FROM place_mentions
LEFT JOIN ref_lists same ON same.list_name = 'region' AND same.entry_key = raw_region_code
LEFT JOIN ref_lists stripped ON stripped.list_name = 'region' AND stripped.entry_key = rtrim(raw_region_code, 'O')
WHERE raw_region_code IS NOT NULL OR source_system = 'DHIS'
