WITH users AS (SELECT user_id, country FROM stg_users),
rows_ AS (SELECT u.country, count(m.user_id) AS membership_rows, count(DISTINCT m.group_id) AS groups_joined
          FROM users u LEFT JOIN stg_users_memberships m ON m.user_id = u.user_id GROUP BY u.country),
answers AS (SELECT u.country, count(*) AS answer_count
            FROM users u JOIN stg_events_responses r ON r.user_id = u.user_id WHERE r.response IS NOT NULL GROUP BY u.country),
counted AS (SELECT country, count(*) AS user_count FROM users GROUP BY country)
SELECT c.country, c.user_count, rows_.membership_rows, rows_.groups_joined, coalesce(a.answer_count, 0) AS answer_count
FROM counted c
JOIN rows_ ON rows_.country IS NOT DISTINCT FROM c.country
LEFT JOIN answers a ON a.country IS NOT DISTINCT FROM c.country
