-- uses: earlier_build_warehouse, build_warehouse, dim_country_incremental, dim_organisation_incremental
-- uses: source_map_incremental, quarantined_responses, exception_history
SELECT table_name, coalesce(mode, 'REBUILD') AS load_mode, earlier.row_count AS rows_after_run1,
       coalesce(kept, latest.row_count) AS rows_after_run2
FROM earlier_build_warehouse earlier
JOIN build_warehouse latest USING (table_name)
LEFT JOIN (
    SELECT 'dim_country', 'INSERT_ONLY', count(*) FROM dim_country_incremental
    UNION ALL SELECT 'dim_organisation', 'INSERT_ONLY', count(*) FROM dim_organisation_incremental
    UNION ALL SELECT 'bridge_source_map', 'INSERT_ONLY', count(*) FROM source_map_incremental
    UNION ALL SELECT 'quarantine_rows', 'INSERT_ONLY', count(*) FROM quarantined_responses
    UNION ALL SELECT 'load_exceptions', 'MERGE', count(*) FROM exception_history
    UNION ALL SELECT 'dim_service_point', 'REBUILD', count(*) + 1
              FROM dim_organisation_incremental WHERE org_type = 'Member Association'
) stateful(table_name, mode, kept) USING (table_name)
