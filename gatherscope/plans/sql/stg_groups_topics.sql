SELECT * FROM stg_groups_topics
