SELECT season, match_number, team_batting, "over", number, player_out, type, bowler
FROM dismissals
WHERE type <> 'run out'
