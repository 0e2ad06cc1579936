raw_membership_details AS (FROM raw_membership_details WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_budget_focus_area AS (FROM raw_budget_focus_area WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_budget_expense AS (FROM raw_budget_expense WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_total_income AS (FROM raw_total_income WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_dhis_values AS (FROM raw_dhis_values WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_humanitarian_er AS (FROM raw_humanitarian_er WHERE load_ts < TIMESTAMP '2025-07-01'),
raw_humanitarian_training AS (FROM raw_humanitarian_training WHERE load_ts < TIMESTAMP '2025-07-01'),
resolution_decisions AS (FROM resolution_decisions WHERE decided_at < TIMESTAMP '2025-07-01')
