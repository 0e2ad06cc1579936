-- uses: stage_membership
SELECT *, count(*) OVER (PARTITION BY entity_code_num) AS records_seen
FROM stage_membership
WHERE entity_code_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_code_num
    ORDER BY reporting_year DESC NULLS LAST, load_ts DESC, source_file DESC, source_sheet DESC, source_row_number DESC
) = 1
