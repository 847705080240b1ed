SELECT file_id, file_name, season, match_number FROM readable_files
