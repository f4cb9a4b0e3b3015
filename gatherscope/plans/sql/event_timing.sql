SELECT event_id, name, group_id, created_at, start_time,
       duration_seconds / 60000.0::DOUBLE AS duration_minutes,
       hour(start_time)::BIGINT AS hour_of_event,
       dayname(start_time) AS day_of_event,
       date_sub('day', created_at, start_time) AS event_prep_time_days,
       row_number() OVER (PARTITION BY group_id ORDER BY created_at NULLS FIRST, event_id) AS nth_event_of_the_group
FROM stg_events
