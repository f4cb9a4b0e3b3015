WITH members AS (
    SELECT e.event_id, count(DISTINCT m.user_id) AS member_count
    FROM stg_events e
    JOIN stg_users_memberships m ON m.group_id = e.group_id AND m.joined_at < e.start_time
    GROUP BY e.event_id
)
SELECT e.event_id, e.group_id, members.member_count, e.created_at, e.start_time, e.rsvp_limit,
       count(r.response) AS rsvps_count,
       count(*) FILTER (WHERE r.response = 'yes') AS rsvps_yes_count,
       count(*) FILTER (WHERE r.response = 'no') AS rsvps_no_count,
       count(*) FILTER (WHERE r.response = 'waitlist') AS rsvps_waitlist_count,
       round(avg(date_sub('hour', e.created_at, r.responded_at))::DECIMAL(38, 6), 2)::DOUBLE AS avg_response_time_hour
FROM stg_events e
JOIN stg_events_responses r ON r.event_id = e.event_id
LEFT JOIN members ON members.event_id = e.event_id
GROUP BY e.event_id, e.group_id, members.member_count, e.created_at, e.start_time, e.rsvp_limit
