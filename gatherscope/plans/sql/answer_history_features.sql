WITH answers AS (
    SELECT event_id, e.group_id, r.user_id, r.responded_at, r.response IN ('yes', 'waitlist') AS positive
    FROM stg_events_responses r JOIN stg_events e USING (event_id)
    WHERE r.user_id IS NOT NULL AND r.responded_at IS NOT NULL AND r.response IS NOT NULL
), of_user AS (
    SELECT a.*, count(*) OVER earlier AS prior_answers, count(*) FILTER (positive) OVER earlier AS prior_positive
    FROM answers a
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY responded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
), joins AS (
    SELECT group_id, user_id, min(joined_at) AS first_join FROM stg_users_memberships
    WHERE group_id IS NOT NULL AND user_id IS NOT NULL AND joined_at IS NOT NULL GROUP BY ALL
), moments AS (
    SELECT group_id, start_time AS t, 1 AS event, 0 AS member FROM stg_events WHERE start_time IS NOT NULL
    UNION ALL SELECT group_id, first_join, 0, 1 FROM joins
    UNION ALL SELECT DISTINCT group_id, responded_at, 0, 0 FROM answers
), of_group AS (
    SELECT DISTINCT group_id, t, coalesce(sum(event) OVER earlier, 0)::BIGINT AS group_events, coalesce(sum(member) OVER earlier, 0)::BIGINT AS group_members
    FROM moments WHERE group_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY group_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT u.event_id, u.group_id, u.user_id, u.responded_at, u.positive, u.prior_answers, u.prior_positive,
       coalesce(g.group_events, 0) AS group_events, coalesce(g.group_members, 0) AS group_members,
       CASE WHEN j.first_join < u.responded_at THEN date_sub('day', j.first_join, u.responded_at) END AS member_days
FROM of_user u
LEFT JOIN of_group g ON g.group_id = u.group_id AND g.t = u.responded_at
LEFT JOIN joins j ON j.group_id = u.group_id AND j.user_id = u.user_id
