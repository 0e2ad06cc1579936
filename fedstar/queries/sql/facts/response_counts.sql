-- uses: stage_responses
UNPIVOT (SELECT source_row_number AS response_key, COLUMNS('_services$|_care$|_session$') FROM stage_responses)
ON COLUMNS(* EXCLUDE (response_key)) INTO NAME counted VALUE service_count
