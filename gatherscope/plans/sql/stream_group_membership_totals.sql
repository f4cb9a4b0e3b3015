SELECT group_id, count(*) AS membership_rows, count(DISTINCT user_id) AS distinct_members, max(joined_at) AS latest_join
FROM stg_users_memberships WHERE group_id IS NOT NULL GROUP BY group_id
