WITH known AS (
    SELECT DISTINCT topics, '(^|[^\p{L}\p{Nd}])' || regexp_escape(topics) || '($|[^\p{L}\p{Nd}])' AS pattern
    FROM stg_groups_topics WHERE regexp_matches(topics, '[\p{L}\p{Nd}]')
), texts AS (
    SELECT event_id, group_id, lower(name) AS name, lower(description) AS description
    FROM stg_events WHERE group_id IN (SELECT group_id FROM stg_groups)
), mentioned AS (
    SELECT group_id, topics, count(*) AS event_count FROM texts JOIN known
    ON (contains(name, topics) AND regexp_matches(name, pattern)) OR (contains(description, topics) AND regexp_matches(description, pattern))
    GROUP BY ALL
)
SELECT group_id, row_number() OVER (PARTITION BY group_id ORDER BY event_count DESC, topics) AS rank, topics, event_count
FROM mentioned m WHERE NOT EXISTS (SELECT 1 FROM stg_groups_topics t WHERE t.group_id = m.group_id AND t.topics = m.topics)
QUALIFY rank <= 5
