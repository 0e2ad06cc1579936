SELECT NULL AS subject_area, 'Membership Details' AS layer, source_file, load_ts FROM raw_membership_details
UNION ALL SELECT 'Budget - Focus Area', 'Budget Focus Area', source_file, load_ts FROM raw_budget_focus_area
UNION ALL SELECT 'Budget - Expense', 'Budget Expense', source_file, load_ts FROM raw_budget_expense
UNION ALL SELECT 'MA Income', 'Total Income', source_file, load_ts FROM raw_total_income
UNION ALL SELECT 'DHIS - SRH Service', 'DHIS SRH Service', source_file, load_ts
          FROM raw_dhis_values WHERE source_sheet = 'SRH'
UNION ALL SELECT 'DHIS - CYP', 'DHIS CYP', source_file, load_ts FROM raw_dhis_values WHERE source_sheet = 'CYP'
UNION ALL SELECT 'DHIS - Clients Totals', 'DHIS Clients Totals', source_file, load_ts
          FROM raw_dhis_values WHERE source_sheet = 'CLIENTS'
UNION ALL SELECT 'Humanitarian - Response', 'Humanitarian ER', source_file, load_ts FROM raw_humanitarian_er
UNION ALL SELECT 'Humanitarian - Training', 'Humanitarian Training', source_file, load_ts FROM raw_humanitarian_training
