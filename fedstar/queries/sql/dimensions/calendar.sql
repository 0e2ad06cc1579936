SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, year(d)::INT AS calendar_year,
       quarter(d)::INT AS calendar_quarter, 'Q' || quarter(d) AS quarter_name, month(d)::INT AS month_number,
       strftime(d, '%b') AS month_name, strftime(d, '%m%d') = '1231' AS is_year_end
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) days(d)
