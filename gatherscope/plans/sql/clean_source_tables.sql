WITH keyed AS (
    SELECT 'groups_raw' AS table_name, group_id AS key, true AS is_unique FROM groups_raw
    UNION ALL SELECT 'events_raw', group_id, false FROM events_raw
    UNION ALL SELECT 'users_raw', user_id::VARCHAR, true FROM users_raw
    UNION ALL SELECT 'venues_raw', venue_id::VARCHAR, true FROM venues_raw
), counted AS (
    SELECT table_name, count(*) AS rows_read, count(*) - count(key) AS null_key_rows,
           CASE WHEN bool_and(is_unique) THEN count(key) - count(DISTINCT key) ELSE 0 END AS repeated_key_rows
    FROM keyed GROUP BY table_name
)
SELECT table_name, rows_read, rows_read - null_key_rows - repeated_key_rows AS rows_kept, null_key_rows, repeated_key_rows FROM counted
