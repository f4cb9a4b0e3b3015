SELECT group_id, name, created, "time", count(*) AS copies
FROM events_raw
GROUP BY group_id, name, description, created, "time", duration, rsvp_limit, venue_id, status, rsvps
HAVING count(*) > 1
