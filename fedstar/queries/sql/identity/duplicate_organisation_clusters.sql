-- uses: stage_membership
WITH RECURSIVE traits AS (
    SELECT DISTINCT entity_code_num AS entity,
           unnest(['1' || ma_acronym, if(contact_email LIKE '%@%', '2' || lower(contact_email), NULL)]) AS trait
    FROM stage_membership WHERE entity_code_num IS NOT NULL
), links AS (
    SELECT DISTINCT a.entity AS here, b.entity AS there FROM traits a JOIN traits b USING (trait)
), reach(entity, other) AS (
    SELECT entity, entity FROM traits
    UNION
    SELECT entity, there FROM reach JOIN links ON here = other
)
SELECT entity AS entity_code_num, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
