WITH first_join AS (
    SELECT group_id, user_id, min(joined_at) AS first_join FROM stg_users_memberships
    WHERE group_id IS NOT NULL AND joined_at IS NOT NULL GROUP BY group_id, user_id
), flagged AS (
    SELECT f.group_id, f.user_id, f.first_join,
           EXISTS (SELECT 1 FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
                   WHERE e.group_id = f.group_id AND r.user_id = f.user_id AND r.response IN ('yes', 'waitlist')
                     AND e.start_time > f.first_join AND e.start_time <= f.first_join + INTERVAL 2160 HOUR) AS engaged
    FROM first_join f
)
SELECT group_id, date_trunc('month', first_join)::DATE AS cohort_month, count(*) AS cohort_size,
       count(*) FILTER (WHERE engaged) AS engaged,
       count(*) FILTER (WHERE engaged) / count(*)::DOUBLE AS engaged_share
FROM flagged GROUP BY group_id, date_trunc('month', first_join)::DATE
