-- uses: keyed_health_values
SELECT reporting_year, country_name, date_key, country_key, ma_key,
       max(metric_value) FILTER (data_name = 'Estimated clients aged 10-19') AS clients_10_19,
       max(metric_value) FILTER (data_name = 'Estimated clients aged 10-24') AS clients_10_24,
       max(metric_value) FILTER (data_name = 'Estimated female clients') AS female_clients,
       max(metric_value) FILTER (data_name = 'Estimated poor and/or vulnerable clients') AS poor_vulnerable_clients,
       max(metric_value) FILTER (data_name = 'Estimated total clients') AS total_clients,
       max(metric_value) FILTER (data_name = 'SRH S+R 0 - 24') AS srh_sr_0_24,
       max(metric_value) FILTER (data_name = 'SRH S+R Total') AS srh_sr_total,
       max(metric_value) FILTER (data_name = 'SDP - Number of SDPs per type') AS sdp_count,
       max(source_file) AS source_file
FROM keyed_health_values WHERE source_sheet = 'CLIENTS' GROUP BY ALL
