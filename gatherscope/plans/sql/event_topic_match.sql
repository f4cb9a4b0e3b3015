SELECT e.event_id, e.group_id, length(e.name) AS name_length, length(e.description) AS description_length,
       count(DISTINCT t.topics) AS nr_of_group_topics,
       count(*) FILTER (WHERE upper(e.name) LIKE '%' || upper(t.topics) || '%') AS name_topic_match,
       count(*) FILTER (WHERE upper(e.description) LIKE '%' || upper(t.topics) || '%') AS description_topic_match
FROM stg_events e
LEFT JOIN stg_groups_topics t ON t.group_id = e.group_id
GROUP BY e.event_id, e.group_id, e.name, e.description
