SELECT 'groups_raw' AS table_name, count(*) AS row_count, coalesce(sum(coalesce(len(topics), 0)), 0)::BIGINT AS nested_count FROM groups_raw
UNION ALL SELECT 'events_raw', count(*), coalesce(sum(coalesce(len(rsvps), 0)), 0)::BIGINT FROM events_raw
UNION ALL SELECT 'users_raw', count(*), coalesce(sum(coalesce(len(memberships), 0)), 0)::BIGINT FROM users_raw
UNION ALL SELECT 'venues_raw', count(*), 0::BIGINT FROM venues_raw
