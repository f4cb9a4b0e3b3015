WITH candidate_rows AS (
    SELECT m.group_id, m.user_id, e.event_id, e.start_time, r.response
    FROM stg_users_memberships m
    JOIN stg_groups g ON g.group_id = m.group_id
    LEFT JOIN stg_events e ON e.group_id = m.group_id AND e.start_time > m.joined_at
    LEFT JOIN stg_events_responses r ON r.event_id = e.event_id AND r.user_id = m.user_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, user_id
                                 ORDER BY start_time NULLS FIRST, event_id NULLS FIRST, response NULLS FIRST) AS rn
    FROM candidate_rows
), per_member AS (
    SELECT group_id, user_id, bool_or(response IS NOT NULL) AS responded,
           bool_or(coalesce(response IN ('yes', 'waitlist'), false)) AS positive
    FROM ranked WHERE rn <= 5 GROUP BY group_id, user_id
)
SELECT g.group_id,
       count(*) FILTER (WHERE pm.responded) AS active_respondents,
       count(*) FILTER (WHERE pm.positive) AS active_participants
FROM stg_groups g LEFT JOIN per_member pm ON pm.group_id = g.group_id
GROUP BY g.group_id
