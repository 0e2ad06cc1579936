-- uses: dated_gender_services
SELECT calendar_year, gender, service_mode, sum(service_count)::BIGINT AS services
FROM dated_gender_services GROUP BY ALL
