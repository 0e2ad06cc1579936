-- uses: newest_records, resolve_countries
SELECT entity_code_num, ma_acronym, affiliate_name, organisation_name_en, primary_contact, contact_email,
       reporting_year, iso_alpha3 AS home_country_iso3
FROM newest_records LEFT JOIN resolve_countries ON normalized_key = upper(country_of_operation)
