WITH active AS (
    SELECT DISTINCT user_id, CAST(responded_at AS DATE) AS day FROM stg_events_responses
    WHERE user_id IS NOT NULL AND responded_at IS NOT NULL AND response IS NOT NULL
),
days AS (SELECT day, count(*) AS daily_users FROM active GROUP BY day)
SELECT d.day, d.daily_users, count(DISTINCT a.user_id) FILTER (a.day > d.day - 7) AS weekly_users,
       count(DISTINCT a.user_id) AS monthly_users
FROM days d JOIN active a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day, d.daily_users
