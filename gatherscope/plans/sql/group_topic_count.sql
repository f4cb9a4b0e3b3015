SELECT g.group_id, count(DISTINCT t.topics) AS number_of_topics
FROM stg_groups g
LEFT JOIN stg_groups_topics t ON t.group_id = g.group_id
GROUP BY g.group_id
