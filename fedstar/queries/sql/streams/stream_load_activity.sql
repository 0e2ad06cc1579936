-- uses: stage_health_values
SELECT date_trunc('day', load_ts)::TIMESTAMP AS window_start, source_sheet, count(*) AS row_count,
       count(*) - count(metric_value) AS unusable_values,
       count(*) FILTER (reporting_year <= year(load_ts) - 2) AS late_rows
FROM stage_health_values GROUP BY ALL
