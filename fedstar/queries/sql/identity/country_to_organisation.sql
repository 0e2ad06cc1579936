-- uses: plan_organisations
SELECT home_country_iso3, min(entity_code_num) AS resolved_ma_key, count(*) AS organisation_count,
       count(*) > 1 AS is_ambiguous
FROM plan_organisations WHERE home_country_iso3 IS NOT NULL GROUP BY ALL
