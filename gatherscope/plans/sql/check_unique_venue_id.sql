SELECT venue_id, count(*) AS n_rows FROM stg_venues WHERE venue_id IS NOT NULL GROUP BY venue_id HAVING count(*) > 1
