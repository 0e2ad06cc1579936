-- uses: uin_traceability, dim_organisation
SELECT resolved_ma_key, source_system, source_natural_key, t.match_method, t.match_confidence, t.match_status
FROM uin_traceability t JOIN dim_organisation USING (ma_key)
