-- uses: dated_services
SELECT region_name, sum(service_count) AS services_delivered
FROM dated_services WHERE date_key = 20251231 AND NOT is_total_rollup GROUP BY ALL
