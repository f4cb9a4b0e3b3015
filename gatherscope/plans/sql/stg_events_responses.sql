SELECT * FROM stg_events_responses
