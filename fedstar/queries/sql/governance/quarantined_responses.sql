-- uses: earlier_classify_responses, classify_responses
SELECT response_key, if(reject_rule = 'MA-02', resolved_ma_key, country_name_display) AS cause, quarantined_at
FROM (SELECT *, TIMESTAMP '2025-07-01' AS quarantined_at FROM earlier_classify_responses
      UNION ALL SELECT *, TIMESTAMP '2026-07-01' FROM classify_responses)
WHERE reject_rule IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_key ORDER BY quarantined_at) = 1
