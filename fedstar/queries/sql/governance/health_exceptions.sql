-- uses: keyed_health_values
SELECT DISTINCT 'int_dhis_service_conformed' AS exception_source, 'DH-01' AS exception_type, v.iso_alpha3 AS subject,
       'no BP-linked MA for this country' AS detail, 'WARN' AS severity, 'CONFIRMED' AS status,
       'These services count for the country, under the Unknown organisation.' AS review_note
FROM keyed_health_values v
JOIN ref_lists ON list_name = 'service_type' AND source_domain = 'DHIS' AND entry_key = data_name
WHERE source_sheet = 'SRH' AND metric_value IS NOT NULL AND ma_key = -1
UNION ALL
SELECT 'int_dhis_cyp_conformed', 'DH-02', iso_alpha3 || '/' || reporting_year,
       'total=' || total || ' vs sum(methods)=' || parts, 'WARN', 'CONFIRMED',
       'Both figures are loaded. Reports add up the methods.'
FROM (
    SELECT v.iso_alpha3, reporting_year,
           coalesce(sum(metric_value) FILTER (is_total_rollup), 0) AS total,
           coalesce(sum(metric_value) FILTER (NOT is_total_rollup), 0) AS parts
    FROM keyed_health_values v JOIN ref_lists ON list_name = 'method' AND entry_key = data_name
    WHERE source_sheet = 'CYP'
    GROUP BY ALL
)
WHERE abs(total - parts) > 1
