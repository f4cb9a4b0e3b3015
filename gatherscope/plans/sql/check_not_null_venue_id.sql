SELECT * FROM stg_venues WHERE venue_id IS NULL
