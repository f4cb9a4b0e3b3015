WITH tg AS (SELECT DISTINCT topics, group_id FROM stg_groups_topics WHERE topics IS NOT NULL),
ranked AS (SELECT tg.topics, tg.group_id, c.member_count,
                  row_number() OVER (PARTITION BY tg.topics ORDER BY c.member_count DESC, tg.group_id) AS rank
           FROM tg JOIN group_member_count c ON c.group_id = tg.group_id)
SELECT topics, group_id, rank, member_count FROM ranked WHERE rank <= 10
