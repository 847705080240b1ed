SELECT * EXCLUDE (file_id) FROM built_match
