SELECT r.user_id, count(*) AS n_answers FROM stg_events_responses r
WHERE r.user_id IS NOT NULL AND r.user_id NOT IN (SELECT user_id FROM stg_users)
GROUP BY r.user_id
