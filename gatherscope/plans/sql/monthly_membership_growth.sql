WITH monthly AS (
    SELECT group_id, date_trunc('month', joined_at)::DATE AS month, count(*) AS new_members
    FROM stg_users_memberships WHERE group_id IS NOT NULL AND joined_at IS NOT NULL GROUP BY 1, 2
)
SELECT group_id, month, new_members,
       sum(new_members) OVER (PARTITION BY group_id ORDER BY month)::BIGINT AS total_members
FROM monthly
