SELECT
    row_number() OVER (ORDER BY file_name, file_id, innings_no, over_no, number) - 1 AS "index",
    season, match_number, team_batting, "over", number
FROM sound_balls
WHERE age = 1
