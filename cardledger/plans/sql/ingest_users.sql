SELECT * FROM clean_users
