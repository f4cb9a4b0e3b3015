WITH counts AS (
    SELECT g.group_id, count(DISTINCT m.user_id) AS member_count
    FROM stg_groups g LEFT JOIN stg_users_memberships m ON m.group_id = g.group_id
    GROUP BY g.group_id
), pairs AS (
    SELECT a.group_id, b.group_id AS other_group, count(DISTINCT a.user_id) AS shared_users
    FROM stg_users_memberships a
    JOIN stg_users_memberships b ON a.user_id = b.user_id AND a.group_id <> b.group_id
    WHERE a.group_id IN (SELECT group_id FROM stg_groups)
    GROUP BY a.group_id, b.group_id
)
SELECT p.group_id, c.member_count, p.other_group, p.shared_users,
       p.shared_users * 100.0::DOUBLE / c.member_count AS similarity_percentage
FROM pairs p JOIN counts c ON c.group_id = p.group_id
