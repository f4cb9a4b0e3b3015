SELECT g.group_id, count(DISTINCT m.user_id) AS member_count
FROM stg_groups g
LEFT JOIN stg_users_memberships m ON m.group_id = g.group_id
GROUP BY g.group_id
