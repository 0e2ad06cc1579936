-- uses: earlier_dim_country, dim_country
SELECT *, 1 AS first_run FROM earlier_dim_country
UNION ALL
SELECT (SELECT greatest(max(country_key), 0) FROM earlier_dim_country) + row_number() OVER (ORDER BY country_key),
       * EXCLUDE (country_key), 2
FROM dim_country fresh
WHERE country_key > 0 AND NOT EXISTS (
    FROM earlier_dim_country old
    WHERE old.country_key > 0 AND old.business_key = fresh.business_key
      AND old.iso_alpha3 IS NOT DISTINCT FROM fresh.iso_alpha3)
