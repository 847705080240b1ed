SELECT season, match_number, team_batting, "over", number, batter, bowler, wides, noballs
FROM balls
WHERE legal = 0
