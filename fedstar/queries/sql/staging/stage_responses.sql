SELECT source_row_number, source_file, source_sheet, load_batch_id, load_ts,
       nullif(trim(funding, ' '), '') AS funding,
       try_strptime(regexp_extract(COLUMNS('_date$'),
           '^ *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}) *$', 1),
           ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE,
       try_cast(regexp_extract(year,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4, 0))::INT AS reporting_year,
       nullif(trim(region, ' '), '') AS region,
       nullif(trim(country, ' '), '') AS country,
       nullif(trim(member_association, ' '), '') AS member_association,
       try_cast(regexp_extract(grant_usd,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 2)) AS grant_usd,
       nullif(trim(disasters_category, ' '), '') AS disasters_category,
       nullif(trim(sub_category, ' '), '') AS sub_category,
       try_cast(regexp_extract(COLUMNS('people_|_services$|_care$|awareness_|_conducted$|_kits$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 0))::BIGINT,
       try_cast(regexp_extract(cyps,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 2)) AS cyps,
       try_cast(regexp_extract(COLUMNS('_averted$'),
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 0))::BIGINT
FROM raw_humanitarian_er
