WITH g AS (SELECT group_id, city FROM stg_groups WHERE city IS NOT NULL),
ev AS (SELECT g.city, count(e.event_id) AS event_count FROM g LEFT JOIN stg_events e ON e.group_id = g.group_id GROUP BY g.city),
mem AS (SELECT g.city, count(DISTINCT m.user_id) AS member_count FROM g LEFT JOIN stg_users_memberships m ON m.group_id = g.group_id GROUP BY g.city),
ans AS (SELECT g.city, count(r.response) AS answer_count FROM g JOIN stg_events e ON e.group_id = g.group_id
        JOIN stg_events_responses r ON r.event_id = e.event_id GROUP BY g.city),
cnt AS (SELECT city, count(*) AS group_count FROM g GROUP BY city)
SELECT cnt.city, cnt.group_count, ev.event_count, mem.member_count, coalesce(ans.answer_count, 0) AS answer_count
FROM cnt JOIN ev ON ev.city = cnt.city JOIN mem ON mem.city = cnt.city LEFT JOIN ans ON ans.city = cnt.city
