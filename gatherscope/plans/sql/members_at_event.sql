SELECT e.event_id, e.group_id, e.start_time, count(DISTINCT m.user_id) AS member_count
FROM stg_events e
JOIN stg_users_memberships m ON m.group_id = e.group_id AND m.joined_at < e.start_time
GROUP BY e.event_id, e.group_id, e.start_time
