WITH t AS (SELECT DISTINCT group_id, topics FROM stg_groups_topics WHERE topics IS NOT NULL)
SELECT a.topics AS topic_a, b.topics AS topic_b, count(*) AS group_count
FROM t a JOIN t b ON a.group_id = b.group_id AND a.topics < b.topics
GROUP BY a.topics, b.topics
