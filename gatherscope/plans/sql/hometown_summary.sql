SELECT hometown_cleaned, count(*) AS user_count FROM stg_users GROUP BY hometown_cleaned
