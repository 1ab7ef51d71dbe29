SELECT * FROM clean_permits
