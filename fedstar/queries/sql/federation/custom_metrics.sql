-- uses: dated_services
SELECT calendar_year, region_name, description AS service_group, sum(service_count) AS services_delivered
FROM dated_services WHERE NOT is_total_rollup GROUP BY ALL
