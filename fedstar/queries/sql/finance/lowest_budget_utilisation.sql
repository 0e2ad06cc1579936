-- uses: dated_budgets
SELECT row_number() OVER (ORDER BY utilisation_rate, ma_uin)::INT AS underspend_rank, *
FROM (SELECT ma_uin, affiliate_name, sum(budget) AS total_budget, sum(actual) AS total_actual,
             sum(actual) / sum(budget)::DOUBLE AS utilisation_rate
      FROM dated_budgets WHERE budget_split = 'FOCUS_AREA' AND date_key = 20241231
      GROUP BY ALL HAVING sum(budget) > 0)
QUALIFY underspend_rank <= 10
