-- uses: earlier_all_exceptions, all_exceptions, listed_points, dim_organisation_incremental
WITH found AS (
    SELECT *, 'run-1' AS run, TIMESTAMP '2025-07-01' AS seen_at FROM earlier_all_exceptions
    UNION ALL
    SELECT *, 'run-2', TIMESTAMP '2026-07-01' FROM all_exceptions WHERE exception_type <> 'GIS-01'
    UNION ALL
    SELECT 'int_ma_location_matched', 'GIS-01', name, 'country_reference=' || country_reference, 'WARN', 'NEEDS_REVIEW',
           'No association has a name like this, so the point is not on the map.', 'run-2', TIMESTAMP '2026-07-01'
    FROM listed_points
    ANTI JOIN dim_organisation_incremental ON org_type = 'Member Association'
        AND (contains(lower(name), lower(affiliate_name)) OR contains(lower(affiliate_name), lower(name)))
), keyed AS (
    SELECT md5(concat(exception_source, '|', exception_type, '|', subject, '|', detail)) AS exception_key, * FROM found
)
SELECT * EXCLUDE (run, seen_at), run AS load_batch_id,
       min(seen_at) OVER (PARTITION BY exception_key) AS first_detected_at, seen_at AS last_seen_at
FROM keyed
QUALIFY row_number() OVER (
    PARTITION BY exception_key ORDER BY seen_at DESC, subject NULLS FIRST, detail NULLS FIRST) = 1
