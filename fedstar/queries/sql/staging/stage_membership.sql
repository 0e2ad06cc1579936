SELECT source_row_number, source_file, source_sheet, load_batch_id, load_ts,
       nullif(trim(region, ' '), '') AS region,
       nullif(trim(affiliate_name, ' '), '') AS affiliate_name,
       nullif(trim(country_of_operation, ' '), '') AS country_of_operation,
       nullif(trim(entity_code, ' '), '') AS entity_code,
       upper(nullif(trim(split_part(entity_code, '(', 1), ' '), '')) AS ma_acronym,
       coalesce(nullif(regexp_extract(entity_code, '\(([0-9]+)\)', 1), ''),
                nullif(regexp_extract(entity_code, '[0-9]+'), '')) AS entity_code_num,
       try_cast(regexp_extract(year,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4, 0))::INT AS reporting_year,
       nullif(trim(organisation_name_en, ' '), '') AS organisation_name_en,
       nullif(trim(organisation_name, ' '), '') AS organisation_name,
       nullif(trim(primary_contact, ' '), '') AS primary_contact,
       nullif(trim(contact_email, ' '), '') AS contact_email,
       try_cast(regexp_extract(COLUMNS('^grant_'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 2))
FROM raw_membership_details
