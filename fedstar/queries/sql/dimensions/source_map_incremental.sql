-- uses: earlier_offered_source_links, offered_source_links, dim_organisation_incremental
SELECT ma_key, offers.* EXCLUDE (resolved_ma_key), DATE '9999-12-31' AS valid_to
FROM (SELECT *, DATE '2025-07-01' AS valid_from FROM earlier_offered_source_links
      UNION ALL SELECT *, DATE '2026-07-01' FROM offered_source_links) offers
JOIN dim_organisation_incremental o ON o.resolved_ma_key = offers.resolved_ma_key AND ma_key > 0
QUALIFY row_number() OVER (PARTITION BY ma_key, source_system ORDER BY valid_from) = 1
