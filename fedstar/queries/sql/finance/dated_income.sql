-- uses: fact_income, calendar, dim_organisation
SELECT *, coalesce(list_sum([federation_income, international_income, local_income]), 0) AS income
FROM fact_income JOIN calendar USING (date_key) JOIN dim_organisation USING (ma_key)
