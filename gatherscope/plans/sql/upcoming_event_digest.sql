WITH upcoming AS (
    SELECT event_id, group_id, name, start_time FROM stg_events
    WHERE status = 'upcoming' AND group_id IS NOT NULL AND start_time IS NOT NULL
), answered AS (
    SELECT DISTINCT r.user_id, u.group_id, u.name, u.start_time
    FROM stg_events_responses r JOIN upcoming u ON u.event_id = r.event_id WHERE r.response IS NOT NULL
), unanswered AS (
    SELECT DISTINCT m.user_id, u.group_id, u.name, u.start_time
    FROM stg_users_memberships m JOIN upcoming u ON u.group_id = m.group_id
    WHERE NOT EXISTS (
        SELECT 1 FROM answered a WHERE a.user_id = m.user_id AND a.group_id = u.group_id
        AND a.name IS NOT DISTINCT FROM u.name AND a.start_time = u.start_time
    )
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_time, group_id, name NULLS FIRST) AS rank, group_id, name, start_time
FROM unanswered QUALIFY rank <= 5
