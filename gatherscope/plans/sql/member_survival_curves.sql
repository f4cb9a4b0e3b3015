WITH answers AS (
    SELECT e.group_id, r.user_id, r.responded_at FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
    WHERE r.response IS NOT NULL AND r.responded_at IS NOT NULL
), ends AS (
    SELECT group_id, max(responded_at) AS last_answer FROM answers GROUP BY group_id
), members AS (
    SELECT m.group_id, m.user_id, min(m.joined_at) AS joined,
           greatest(min(m.joined_at), (SELECT max(a.responded_at) FROM answers a WHERE a.group_id = m.group_id AND a.user_id = m.user_id)) AS last_active
    FROM stg_users_memberships m WHERE m.joined_at IS NOT NULL GROUP BY m.group_id, m.user_id
), spans AS (
    SELECT group_id, datesub('day', joined, last_active) AS day, last_active < last_answer - INTERVAL 4320 HOUR AS has_lapsed
    FROM members JOIN ends USING (group_id)
), per_day AS (
    SELECT d.group_id, d.day, count(*) AS at_risk, count(*) FILTER (WHERE s.day = d.day AND s.has_lapsed) AS lapsed
    FROM (SELECT DISTINCT group_id, day FROM spans WHERE has_lapsed) d JOIN spans s ON s.group_id = d.group_id AND s.day >= d.day
    GROUP BY ALL
)
SELECT group_id, day, at_risk, lapsed, product(1 - lapsed / at_risk) OVER (PARTITION BY group_id ORDER BY day) AS survival FROM per_day
