-- uses: stage_budget_focus_area, stage_budget_expense, stage_income, stage_health_values, stage_responses
-- uses: stage_training, classify_responses
WITH lines AS (
    SELECT 'raw_budget_focus_area' AS source_table, * FROM raw_budget_focus_area
    UNION ALL BY NAME SELECT 'raw_budget_expense' AS source_table, * FROM raw_budget_expense
    UNION ALL BY NAME SELECT 'raw_total_income' AS source_table, * FROM raw_total_income
    UNION ALL BY NAME SELECT 'raw_dhis_values' AS source_table, * FROM raw_dhis_values
    UNION ALL BY NAME SELECT 'raw_humanitarian_er' AS source_table, * FROM raw_humanitarian_er
    UNION ALL BY NAME SELECT 'raw_humanitarian_training' AS source_table, * FROM raw_humanitarian_training
), cleaned AS (
    SELECT source_table, source_file, source_sheet, source_row_number,
           list_transform([*COLUMNS(lambda name: name NOT SIMILAR TO '(source|load)_.*')],
                          lambda cell: nullif(trim(cell, ' '), '')) AS cells
    FROM lines
), health AS (
    SELECT *, CASE
        WHEN source_sheet NOT IN ('SRH', 'CYP', 'CLIENTS') THEN 'UNKNOWN_SHEET'
        WHEN NOT coalesce(CASE source_sheet
            WHEN 'SRH' THEN data_name IN (SELECT entry_key FROM ref_lists
                                          WHERE list_name = 'service_type' AND source_domain = 'DHIS')
            WHEN 'CYP' THEN data_name IN (SELECT entry_key FROM ref_lists WHERE list_name = 'method')
            ELSE data_name IN ('Estimated clients aged 10-19', 'Estimated clients aged 10-24',
                               'Estimated female clients', 'Estimated poor and/or vulnerable clients',
                               'Estimated total clients', 'SRH S+R 0 - 24', 'SRH S+R Total',
                               'SDP - Number of SDPs per type') END, false) THEN 'UNKNOWN_NAME'
        WHEN metric_value IS NULL THEN 'NO_VALUE'
        WHEN source_sheet = 'CLIENTS' AND metric_value < max(metric_value) OVER same_figure THEN 'SUPERSEDED'
        END AS loss
    FROM stage_health_values
    WINDOW same_figure AS (PARTITION BY source_sheet, reporting_year, country_name, data_name)
), typed AS (
    SELECT 'raw_budget_focus_area' AS source_table, * FROM stage_budget_focus_area
    UNION ALL BY NAME SELECT 'raw_budget_expense' AS source_table, * FROM stage_budget_expense
    UNION ALL BY NAME SELECT 'raw_total_income' AS source_table, * FROM stage_income
    UNION ALL BY NAME SELECT 'raw_dhis_values' AS source_table, * FROM health
    UNION ALL BY NAME SELECT 'raw_humanitarian_training' AS source_table, * FROM stage_training
    UNION ALL BY NAME
    SELECT 'raw_humanitarian_er' AS source_table, s.*, reject_rule
    FROM stage_responses s JOIN classify_responses ON response_key = source_row_number
)
SELECT source_table, source_file, source_sheet, source_row_number,
       CASE WHEN reject_rule IS NOT NULL THEN 'REJECT'
            WHEN source_table = 'raw_dhis_values' AND list_count(cells) = 0 THEN 'FILTERED'
            ELSE coalesce(loss, if(reporting_year BETWEEN 2020 AND 2030, 'LOADED', 'UNDATED')) END AS outcome,
       reject_rule,
       source_row_number > min(source_row_number) OVER (PARTITION BY source_table, source_file, source_sheet, cells)
           AS is_repeat
FROM cleaned JOIN typed USING (source_table, source_file, source_sheet, source_row_number)
