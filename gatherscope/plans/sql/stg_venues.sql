SELECT * FROM stg_venues
