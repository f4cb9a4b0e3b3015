SELECT date_trunc('hour', responded_at) AS window_start, response, count(*) AS answers
FROM stg_events_responses WHERE responded_at IS NOT NULL
GROUP BY 1, 2
