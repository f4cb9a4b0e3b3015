SELECT m.group_id, count(*) AS n_memberships FROM stg_users_memberships m
WHERE m.group_id IS NOT NULL AND m.group_id NOT IN (SELECT group_id FROM stg_groups WHERE group_id IS NOT NULL)
GROUP BY m.group_id
