-- Staging tables over the raw exports, in DuckDB's dialect; every statement here reads these names.
stg_events AS (
    SELECT row_number() OVER () AS event_id, group_id, name,
           regexp_replace(description, '<[^>\n]*>', '', 'g') AS description,
           epoch_ms(created) AS created_at, epoch_ms("time") AS start_time,
           duration AS duration_seconds, rsvp_limit, venue_id, status, rsvps
    FROM events_raw
),
stg_events_responses AS (
    SELECT event_id, r.user_id AS user_id, epoch_ms(r."when") AS responded_at,
           lower(r.response) AS response, r.guests AS guests, rsvp_limit
    FROM (SELECT event_id, rsvp_limit, unnest(rsvps) AS r FROM stg_events)
),
stg_groups AS (
    SELECT group_id, name, regexp_replace(description, '<[^>\n]*>', '', 'g') AS description,
           link, epoch_ms(created) AS created_at, city, lat, lon, topics
    FROM groups_raw
),
stg_groups_topics AS (
    SELECT group_id, lower(t) AS topics FROM (SELECT group_id, unnest(topics) AS t FROM stg_groups)
),
stg_users AS (
    SELECT user_id, upper(country) AS country, city, hometown,
           regexp_replace(
               string_split(regexp_replace(hometown, '\([^)]+\)', '', 'g'), ',')[1],
               '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS hometown_cleaned,
           memberships
    FROM users_raw
),
stg_users_memberships AS (
    SELECT user_id, m.group_id AS group_id, epoch_ms(m.joined) AS joined_at
    FROM (SELECT user_id, unnest(memberships) AS m FROM stg_users)
),
stg_venues AS (
    SELECT venue_id, name, city, upper(country) AS country, lat, lon FROM venues_raw
)
