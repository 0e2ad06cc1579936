SELECT source_system, tag,
       nullif(trim(country, ' '), '') AS spelling,
       upper(spelling) AS normalized_key,
       upper(nullif(trim(region, ' '), '')) AS raw_region_code,
       upper(nullif(trim(acronym, ' '), '')) AS ma_acronym
FROM (
    SELECT 'BP', 'BP', country_of_operation, region, NULL FROM raw_membership_details
    UNION ALL
    SELECT 'DHIS', 'DHIS_' || source_sheet, country_name,
           (SELECT arg_max(entry_key, length(entry_key)) FROM ref_lists
            WHERE list_name = 'region' AND starts_with(upper(source_file), entry_key)),
           NULL
    FROM raw_dhis_values
    UNION ALL SELECT 'HUMANITARIAN', 'HUMANITARIAN', country, region, member_association FROM raw_humanitarian_er
    UNION ALL SELECT 'TRAINING', 'TRAINING', country, region, member_association FROM raw_humanitarian_training
) cells(source_system, tag, country, region, acronym)
