SELECT season, match_number, role, name, registry[name] AS player_id, count(*) AS mentions
FROM file_names JOIN current_files USING (file_id)
GROUP BY ALL
