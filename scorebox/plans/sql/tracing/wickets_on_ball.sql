SELECT
    season, match_number, team_batting, "over", number,
    wickets, CAST(credited AS INT) AS credited_wickets
FROM built_balls
