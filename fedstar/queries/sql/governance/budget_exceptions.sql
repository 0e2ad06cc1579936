-- uses: budget_grains
SELECT 'int_budget_' || lower(budget_split) || '_dedup' AS exception_source,
       if(has_negative_amount, 'FN-02', 'FN-03') AS exception_type,
       entity_code_num || '/' || reporting_year || '/' || heading AS subject,
       'src_line_count=' || src_line_count AS detail, 'WARN' AS severity, 'CONFIRMED' AS status,
       if(has_negative_amount, 'A negative amount lowers this total.', 'A blank amount counts as 0.') AS review_note
FROM budget_grains WHERE has_negative_amount OR has_null_amount
