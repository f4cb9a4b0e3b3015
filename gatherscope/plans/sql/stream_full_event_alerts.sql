WITH counted AS (
    SELECT group_id, name, epoch_ms("time") AS start_time, rsvp_limit,
           (SELECT count(*) FROM unnest(rsvps) AS t(r) WHERE lower(r.response) = 'yes') AS yes_count
    FROM events_raw WHERE rsvp_limit > 0
)
SELECT * FROM counted WHERE yes_count >= rsvp_limit
