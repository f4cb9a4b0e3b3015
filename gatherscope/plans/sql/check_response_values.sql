SELECT response, count(*) AS n_rows FROM stg_events_responses
WHERE response IS NOT NULL AND response NOT IN ('yes', 'no', 'waitlist')
GROUP BY response
