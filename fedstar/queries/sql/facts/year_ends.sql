-- uses: calendar
SELECT calendar_year AS reporting_year, date_key FROM calendar WHERE is_year_end
