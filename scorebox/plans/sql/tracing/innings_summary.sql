SELECT file_id, season, match_number, batting_first, chasing, target_overs, target_runs
FROM built_match
