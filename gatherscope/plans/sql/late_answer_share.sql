SELECT e.group_id, count(*) AS timed_answers,
       count(*) FILTER (WHERE r.responded_at > e.start_time) AS late_answers,
       count(*) FILTER (WHERE r.responded_at < e.created_at) AS early_answers,
       count(*) FILTER (WHERE r.responded_at > e.start_time) / count(*)::DOUBLE AS late_share
FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
WHERE e.group_id IS NOT NULL AND e.start_time IS NOT NULL AND r.responded_at IS NOT NULL
GROUP BY e.group_id
