-- uses: classify_responses, stage_responses
WITH responses AS (
    FROM classify_responses JOIN stage_responses ON response_key = source_row_number
), broken(response_key, code, detail, note) AS (
    SELECT response_key, reject_rule, review_note, review_note FROM responses WHERE reject_rule IS NOT NULL
    UNION ALL
    SELECT response_key, 'HU-03',
           format('actual_people_reached={} > est_people_affected_alert={}',
                  actual_people_reached, est_people_affected_alert),
           'HU-03: more people reached than were affected'
    FROM responses WHERE actual_people_reached > est_people_affected_alert
    UNION ALL
    SELECT response_key, 'HU-04', 'start=' || start_date || ' end=' || end_date,
           'HU-04: the response ends before it starts'
    FROM responses WHERE end_date < start_date
    UNION ALL
    SELECT response_key, 'HU-05',
           format('country_iso3={} resolved_ma_key={}', ifnull(country_iso3, 'NULL'), ifnull(resolved_ma_key, 'NULL')),
           'HU-05: the country or the organisation is unknown'
    FROM responses WHERE country_iso3 IS NULL OR resolved_ma_key IS NULL
)
SELECT 'int_humanitarian_response' AS exception_source, code AS exception_type,
       'response_key=' || response_key AS subject, detail, 'REJECT' AS severity, 'CONFIRMED' AS status,
       note AS review_note
FROM broken
