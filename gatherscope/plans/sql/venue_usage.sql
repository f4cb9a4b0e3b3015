WITH v AS (SELECT DISTINCT venue_id FROM stg_venues WHERE venue_id IS NOT NULL),
answers AS (SELECT event_id, count(*) AS n FROM stg_events_responses WHERE response IS NOT NULL GROUP BY event_id)
SELECT v.venue_id, count(e.event_id) AS event_count, count(DISTINCT e.group_id) AS group_count,
       coalesce(sum(a.n), 0)::BIGINT AS answer_count, min(e.start_time) AS first_start, max(e.start_time) AS last_start
FROM v LEFT JOIN stg_events e ON e.venue_id = v.venue_id LEFT JOIN answers a ON a.event_id = e.event_id
GROUP BY v.venue_id
