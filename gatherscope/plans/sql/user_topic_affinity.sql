WITH ug AS (SELECT DISTINCT user_id, group_id FROM stg_users_memberships WHERE group_id IS NOT NULL),
gt AS (SELECT DISTINCT group_id, topics FROM stg_groups_topics WHERE topics IS NOT NULL),
pos AS (SELECT r.user_id, e.group_id, count(*) AS n FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
        WHERE r.response IN ('yes', 'waitlist') GROUP BY r.user_id, e.group_id)
SELECT ug.user_id, gt.topics, count(*) AS group_count, coalesce(sum(pos.n), 0)::BIGINT AS positive_answers
FROM ug JOIN gt ON gt.group_id = ug.group_id
LEFT JOIN pos ON pos.user_id = ug.user_id AND pos.group_id = ug.group_id
GROUP BY ug.user_id, gt.topics
