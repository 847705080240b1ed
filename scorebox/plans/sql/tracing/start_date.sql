SELECT file_id, season, match_number, start_date FROM built_match
