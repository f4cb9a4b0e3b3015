SELECT g.group_id,
       count(*) FILTER (WHERE upper(g.name) LIKE '%' || upper(t.topics) || '%') AS group_name_topic_match,
       count(*) FILTER (WHERE upper(g.description) LIKE '%' || upper(t.topics) || '%') AS group_description_topic_match
FROM stg_groups g
LEFT JOIN stg_groups_topics t ON t.group_id = g.group_id
GROUP BY g.group_id
