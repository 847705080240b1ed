-- The free-text detail is not stated.
SELECT file_id, rule, j.file_name, season, match_number
FROM (
    SELECT * FROM file_faults
    UNION ALL SELECT file_id, 'duplicate_match' FROM sound_files WHERE age > 1
)
JOIN json_files j USING (file_id)
LEFT JOIN readable_files USING (file_id)
