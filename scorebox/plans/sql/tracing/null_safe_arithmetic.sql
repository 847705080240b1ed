SELECT
    season, match_number, team_batting, "over", number,
    CAST(charged AS BIGINT) AS charged_runs, counted AS counted_balls
FROM balls
