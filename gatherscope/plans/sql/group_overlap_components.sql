WITH RECURSIVE links AS (
    SELECT DISTINCT a.group_id AS src, b.group_id AS dst
    FROM stg_users_memberships a JOIN stg_users_memberships b ON a.user_id = b.user_id AND a.group_id <> b.group_id
    WHERE a.group_id IN (SELECT group_id FROM stg_groups) AND b.group_id IN (SELECT group_id FROM stg_groups)
), reach(node, other) AS (
    SELECT group_id, group_id FROM stg_groups
    UNION
    SELECT reach.node, links.dst FROM reach JOIN links ON links.src = reach.other
), components AS (
    SELECT node AS group_id, min(other) AS component_id FROM reach GROUP BY node
)
SELECT group_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM components
