SELECT group_id, user_id, joined_at,
       row_number() OVER (PARTITION BY group_id ORDER BY joined_at NULLS FIRST, user_id) AS member_count
FROM stg_users_memberships
