SELECT file_id, season, match_number, winner, eliminator FROM built_match
