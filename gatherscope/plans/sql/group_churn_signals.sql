WITH members AS (
    SELECT DISTINCT m.group_id, m.user_id FROM stg_users_memberships m JOIN stg_groups g ON g.group_id = m.group_id
), latest AS (
    SELECT group_id, max(start_time) AS last_event_start FROM stg_events
    WHERE status IS DISTINCT FROM 'upcoming' GROUP BY group_id
), positive AS (
    SELECT e.group_id, r.user_id, count(*) AS positive, max(e.start_time) AS last_positive
    FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
    WHERE r.response IN ('yes', 'waitlist')
    GROUP BY e.group_id, r.user_id
), per_group AS (
    SELECT m.group_id, count(*) AS members, count(p.positive) AS engaged_members,
           count(*) FILTER (WHERE p.last_positive < l.last_event_start - INTERVAL 180 DAY) AS lapsed_members
    FROM members m
    LEFT JOIN positive p ON p.group_id = m.group_id AND p.user_id = m.user_id
    LEFT JOIN latest l ON l.group_id = m.group_id
    GROUP BY m.group_id
)
SELECT g.group_id, coalesce(pg.members, 0) AS members, coalesce(pg.engaged_members, 0) AS engaged_members,
       coalesce(pg.lapsed_members, 0) AS lapsed_members, l.last_event_start,
       pg.lapsed_members / nullif(pg.engaged_members, 0)::DOUBLE AS lapsed_share
FROM stg_groups g LEFT JOIN per_group pg ON pg.group_id = g.group_id LEFT JOIN latest l ON l.group_id = g.group_id
