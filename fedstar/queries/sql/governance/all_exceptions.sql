-- uses: identity_exceptions, budget_exceptions, response_exceptions, health_exceptions
FROM identity_exceptions
UNION ALL FROM budget_exceptions
UNION ALL FROM response_exceptions
UNION ALL FROM health_exceptions
