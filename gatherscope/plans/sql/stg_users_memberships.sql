SELECT * FROM stg_users_memberships
