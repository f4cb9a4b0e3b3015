SELECT e.venue_id, count(*) AS n_events FROM stg_events e
WHERE e.venue_id IS NOT NULL AND e.venue_id NOT IN (SELECT venue_id FROM stg_venues WHERE venue_id IS NOT NULL)
GROUP BY e.venue_id
