WITH per_event AS (
    SELECT e.event_id, dayname(e.start_time) AS day_of_event, hour(e.start_time)::BIGINT AS hour_of_event,
           (SELECT count(*) FROM stg_events_responses r WHERE r.event_id = e.event_id AND r.response IS NOT NULL) AS answers,
           (SELECT count(*) FROM stg_events_responses r WHERE r.event_id = e.event_id AND r.response IN ('yes', 'waitlist')) AS positives
    FROM stg_events e WHERE e.start_time IS NOT NULL
)
SELECT day_of_event, hour_of_event, count(*) AS event_count, sum(answers)::BIGINT AS answer_count,
       sum(positives)::BIGINT AS positive_count
FROM per_event GROUP BY day_of_event, hour_of_event
