-- uses: earlier_classify_responses, classify_responses, dim_organisation_incremental
SELECT response_key, earlier.reject_rule AS rule_run1, latest.reject_rule AS rule_run2,
       CASE WHEN rule_run2 IS NULL THEN 'RELEASED' WHEN rule_run1 IS NULL THEN 'NEWLY_REJECTED'
            ELSE 'STILL_REJECTED' END AS outcome,
       if(outcome = 'RELEASED', coalesce(o.ma_uin, 'MA-UNKNOWN'), NULL) AS ma_uin
FROM classify_responses latest
LEFT JOIN earlier_classify_responses earlier USING (response_key)
LEFT JOIN dim_organisation_incremental o ON ma_key > 0 AND o.resolved_ma_key = latest.resolved_ma_key
WHERE coalesce(rule_run1, rule_run2) IS NOT NULL
