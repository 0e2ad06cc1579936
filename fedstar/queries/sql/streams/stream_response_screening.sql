-- uses: stage_responses, classify_responses
SELECT load_batch_id, coalesce(reject_rule, 'ACCEPTED') AS outcome, count(*) AS response_count,
       sum(grant_usd) AS grant_usd
FROM stage_responses JOIN classify_responses ON response_key = source_row_number GROUP BY ALL
