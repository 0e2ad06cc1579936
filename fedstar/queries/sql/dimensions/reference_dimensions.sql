WITH listed AS (
    SELECT 'dim_geography' AS dimension_name, entry_key AS member_name, region_name AS description
    FROM ref_lists WHERE list_name = 'region'
    UNION ALL BY NAME
    SELECT 'dim_service_type' AS dimension_name, entry_key AS member_name, service_group AS description,
           source_domain, is_srh, is_sgbv, is_total_rollup
    FROM ref_lists WHERE list_name = 'service_type'
    UNION ALL BY NAME
    SELECT 'dim_contraceptive_method' AS dimension_name, entry_key AS member_name, method_category AS description,
           is_total_rollup
    FROM ref_lists WHERE list_name = 'method'
    UNION ALL BY NAME
    SELECT 'dim_training_topic' AS dimension_name, training_topic_name_std AS member_name,
           max(is_safeguarding) AS is_safeguarding, max(is_youth_related) AS is_youth_related
    FROM ref_lists WHERE list_name = 'topic' AND training_topic_name_std IS NOT NULL GROUP BY 2
)
SELECT dimension_name, row_number() OVER (PARTITION BY dimension_name ORDER BY member_name) AS member_key,
       * EXCLUDE (dimension_name)
FROM listed
UNION ALL BY NAME
FROM (VALUES ('dim_gender', 1, 'Male', NULL),
             ('dim_gender', 2, 'Female', NULL),
             ('dim_gender', 3, 'Non-Binary', NULL),
             ('dim_service_mode', 1, 'Clinical Service', NULL),
             ('dim_service_mode', 2, 'Awareness Session', NULL),
             ('dim_geography', -1, 'UNKNOWN', 'Unknown / Unresolved')
) fixed(dimension_name, member_key, member_name, description)
UNION ALL BY NAME
SELECT unnest(['dim_service_type', 'dim_contraceptive_method', 'dim_training_topic', 'dim_gender', 'dim_service_mode'])
           AS dimension_name,
       -1 AS member_key, 'Unknown / Unresolved' AS member_name
