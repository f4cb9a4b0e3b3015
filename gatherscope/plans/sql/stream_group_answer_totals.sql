SELECT e.group_id, count(*) AS event_rows,
       coalesce(sum((SELECT count(*) FROM unnest(e.rsvps) AS t(r) WHERE r.response IS NOT NULL)), 0)::BIGINT AS answer_rows,
       coalesce(sum((SELECT count(*) FROM unnest(e.rsvps) AS t(r) WHERE lower(r.response) = 'yes')), 0)::BIGINT AS yes_count,
       coalesce(sum((SELECT count(*) FROM unnest(e.rsvps) AS t(r) WHERE lower(r.response) = 'no')), 0)::BIGINT AS no_count,
       coalesce(sum((SELECT count(*) FROM unnest(e.rsvps) AS t(r) WHERE lower(r.response) = 'waitlist')), 0)::BIGINT AS waitlist_count
FROM events_raw e WHERE e.group_id IS NOT NULL GROUP BY e.group_id
