WITH attended AS (
    SELECT DISTINCT event_id, user_id FROM stg_events_responses WHERE response = 'yes' AND user_id IS NOT NULL
), met AS (
    SELECT a.user_id, b.user_id AS other_user, count(*) AS shared_events
    FROM attended a JOIN attended b ON a.event_id = b.event_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shared_events DESC, other_user) AS rank, other_user, shared_events
FROM met QUALIFY rank <= 5
