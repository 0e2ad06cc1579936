-- uses: calendar, fact_response
SELECT *, calendar_year AS reporting_year,
       (SELECT count(*) FROM fact_response WHERE start_date_key = c.date_key) AS responses_started,
       (SELECT count(*) FROM fact_response WHERE end_date_key = c.date_key) AS responses_ended,
       (SELECT count(*) FROM fact_response f WHERE f.date_key = c.date_key) AS responses_reported
FROM calendar c
