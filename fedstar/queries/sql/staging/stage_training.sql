SELECT source_row_number, source_file, source_sheet, load_batch_id, load_ts,
       try_cast(regexp_extract(year,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(4, 0))::INT AS reporting_year,
       nullif(trim(training_topic, ' '), '') AS training_topic,
       nullif(trim(country, ' '), '') AS country,
       try_cast(regexp_extract(training_number,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 0))::BIGINT AS training_count,
       try_cast(regexp_extract(people_trend,
           '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$', 1) AS DECIMAL(18, 0))::BIGINT AS people_trained,
       nullif(trim(region, ' '), '') AS region,
       nullif(trim(member_association, ' '), '') AS member_association,
       nullif(trim(funding, ' '), '') AS funding,
       nullif(trim(conducted_by, ' '), '') AS conducted_by
FROM raw_humanitarian_training
