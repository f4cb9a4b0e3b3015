SELECT * FROM stg_groups
