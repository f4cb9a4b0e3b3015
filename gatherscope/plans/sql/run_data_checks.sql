WITH results AS (
    SELECT 'not_null' AS check_type, 'stg_events' AS table_name, 'event_id' AS column_name,
           (SELECT count(*) FROM stg_events WHERE event_id IS NULL) AS failures
    UNION ALL SELECT 'unique', 'stg_events', 'event_id',
           (SELECT count(*) FROM (SELECT event_id FROM stg_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'stg_groups', 'group_id', (SELECT count(*) FROM stg_groups WHERE group_id IS NULL)
    UNION ALL SELECT 'unique', 'stg_groups', 'group_id',
           (SELECT count(*) FROM (SELECT group_id FROM stg_groups WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'stg_users', 'user_id', (SELECT count(*) FROM stg_users WHERE user_id IS NULL)
    UNION ALL SELECT 'unique', 'stg_users', 'user_id',
           (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'stg_venues', 'venue_id', (SELECT count(*) FROM stg_venues WHERE venue_id IS NULL)
    UNION ALL SELECT 'unique', 'stg_venues', 'venue_id',
           (SELECT count(*) FROM (SELECT venue_id FROM stg_venues WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1))
    UNION ALL SELECT 'not_null', 'events_raw', 'group_id', (SELECT count(*) FROM events_raw WHERE group_id IS NULL)
)
SELECT check_type, table_name, column_name, failures, failures = 0 AS passed FROM results
