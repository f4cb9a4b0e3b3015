WITH pairs AS (
    SELECT m.group_id, m.user_id, e.event_id AS eligible_event, r.response
    FROM stg_groups g
    JOIN stg_users_memberships m ON m.group_id = g.group_id
    LEFT JOIN stg_events e ON e.group_id = m.group_id AND e.start_time > m.joined_at
    LEFT JOIN stg_events_responses r ON r.event_id = e.event_id AND r.user_id = m.user_id
)
SELECT group_id, user_id,
       count(response) AS response_count,
       count(*) FILTER (WHERE response IN ('yes', 'waitlist')) AS positive_response_count,
       count(DISTINCT eligible_event) AS event_count
FROM pairs
GROUP BY group_id, user_id
UNION ALL
SELECT g.group_id, NULL::BIGINT, 0, 0, 0
FROM stg_groups g
WHERE NOT EXISTS (SELECT 1 FROM stg_users_memberships m WHERE m.group_id = g.group_id)
