SELECT trim(ma_name_reference, ' ') AS name, country_reference, sample_location_city, latitude, longitude
FROM ref_locations
WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY latitude, longitude, country_reference, sample_location_city) = 1
