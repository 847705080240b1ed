SELECT
    season, match_number,
    CAST(innings_no - 2 AS INT) AS turn,
    played.team AS team_batting,
    CAST(count(ball) AS INT) AS deliveries,
    CAST(coalesce(sum(ball.runs.total), 0) AS BIGINT) AS total_runs,
    CAST(coalesce(sum(len(ball.wickets)), 0) AS INT) AS wickets,
    played.team = info.outcome.eliminator AS won
FROM current_files
JOIN file_innings USING (file_id)
LEFT JOIN file_balls USING (file_id, innings_no)
WHERE innings_no > 2
GROUP BY ALL
