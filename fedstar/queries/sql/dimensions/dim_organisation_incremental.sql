-- uses: earlier_dim_organisation, dim_organisation, dim_country_incremental
WITH newcomers AS (
    SELECT *, row_number() OVER (ORDER BY ma_key) AS turn
    FROM dim_organisation
    WHERE ma_key > 0 AND resolved_ma_key NOT IN (SELECT resolved_ma_key FROM earlier_dim_organisation WHERE ma_key > 0)
), everyone AS (
    SELECT *, DATE '2025-07-01' AS scd_valid_from FROM earlier_dim_organisation
    UNION ALL BY NAME
    SELECT * REPLACE (
               turn + (SELECT max(ma_key) FROM earlier_dim_organisation) AS ma_key,
               printf('MA-%04d', turn + (SELECT count(*) FROM earlier_dim_organisation
                                         WHERE org_type = 'Member Association')) AS ma_uin,
               coalesce((SELECT country_key FROM dim_country_incremental WHERE iso_alpha3 = home_country_iso3), -1)
                   AS home_country_key),
           DATE '2026-07-01' AS scd_valid_from
    FROM newcomers
)
SELECT ma_key, resolved_ma_key, ma_uin, org_type, entity_code_num, ma_acronym, affiliate_name, home_country_key,
       has_business_plan, source_systems, match_method,
       scd_valid_from, DATE '9999-12-31' AS scd_valid_to, true AS scd_is_current
FROM everyone
