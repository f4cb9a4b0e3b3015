SELECT e.event_id, e.group_id, e.start_time, e.rsvp_limit,
       (SELECT count(*) FROM stg_events_responses r WHERE r.event_id = e.event_id AND r.response = 'yes') AS yes_count,
       (SELECT count(*) FROM stg_events_responses r WHERE r.event_id = e.event_id AND r.response = 'yes') / e.rsvp_limit::DOUBLE AS fill_ratio,
       (SELECT count(*) FROM stg_events_responses r WHERE r.event_id = e.event_id AND r.response = 'yes') > e.rsvp_limit AS over_limit
FROM stg_events e WHERE e.rsvp_limit > 0
