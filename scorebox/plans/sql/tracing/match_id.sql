SELECT file_id, season, match_number, season || ' ' || coalesce(match_number, 'None') AS match_id
FROM built_match
