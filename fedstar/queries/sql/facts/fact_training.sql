-- uses: stage_training, year_ends, link_acronyms, dim_organisation, resolve_countries, dim_country
-- uses: reference_dimensions, observed_dimensions
SELECT source_file, source_sheet, source_row_number, coalesce(date_key, -1) AS date_key, coalesce(ma_key, -1) AS ma_key,
       coalesce(country_key, -1) AS country_key, coalesce(t.member_key, -1) AS training_topic_key,
       coalesce(f.member_key, -1) AS funding_key, conducted_by, training_count, people_trained
FROM stage_training
LEFT JOIN year_ends USING (reporting_year)
LEFT JOIN (SELECT ma_acronym, resolved_ma_key FROM link_acronyms UNION ALL SELECT 'FEDSEC', 'FEDSEC') l
    ON l.ma_acronym = upper(member_association)
LEFT JOIN dim_organisation o ON ma_key > 0 AND o.resolved_ma_key = l.resolved_ma_key
LEFT JOIN resolve_countries ON normalized_key = upper(country)
LEFT JOIN dim_country USING (iso_alpha3)
LEFT JOIN reference_dimensions t
    ON t.dimension_name = 'dim_training_topic' AND t.member_key > 0 AND t.member_name = training_topic
LEFT JOIN observed_dimensions f ON f.dimension_name = 'dim_funding' AND f.member_key > 0 AND f.member_name = funding
