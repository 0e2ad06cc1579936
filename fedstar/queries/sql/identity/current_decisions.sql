SELECT decision_type, upper(trim(raw_key, ' ')) AS normalized_key,
       decision_id, resolved_value, decided_by, decided_at, notes
FROM resolution_decisions
WHERE is_active AND decision_type IN ('COUNTRY', 'MA_HOME_COUNTRY') AND normalized_key <> ''
QUALIFY row_number() OVER (
    PARTITION BY decision_type, normalized_key ORDER BY decided_at DESC NULLS LAST, decision_id DESC) = 1
