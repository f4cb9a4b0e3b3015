WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY shared_users DESC, other_group) AS rank
                FROM shared_members)
SELECT group_id, rank, other_group, shared_users, similarity_percentage FROM ranked WHERE rank <= 5
