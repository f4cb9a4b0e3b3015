WITH yes AS (SELECT event_id, count(*) AS n FROM stg_events_responses WHERE response = 'yes' GROUP BY event_id),
limits AS (SELECT venue_id, max(rsvp_limit) AS largest_limit FROM stg_events GROUP BY venue_id HAVING max(rsvp_limit) > 0)
SELECT e.venue_id, l.largest_limit, count(*) AS event_count, count(*) FILTER (y.n > l.largest_limit) AS events_over
FROM stg_events e JOIN limits l ON l.venue_id = e.venue_id LEFT JOIN yes y ON y.event_id = e.event_id
WHERE e.venue_id IN (SELECT venue_id FROM stg_venues WHERE venue_id IS NOT NULL)
GROUP BY e.venue_id, l.largest_limit
