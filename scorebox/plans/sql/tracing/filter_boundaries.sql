SELECT season, match_number, team_batting, "over", number, batter, bowler, runs
FROM balls
WHERE runs IN (4, 6)
