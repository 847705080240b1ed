SELECT
    season, match_number, played.team AS team_batting,
    CAST(innings_no - 1 AS INT) AS innings,
    CAST(len(played.overs) AS INT) AS over_count,
    CAST(len(c.innings[3:]) AS INT) AS innings_dropped
FROM file_innings JOIN current_files c USING (file_id)
WHERE innings_no <= 2
