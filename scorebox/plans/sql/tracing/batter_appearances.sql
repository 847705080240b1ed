SELECT season, match_number, team_batting, "over", number, player_id, on_strike FROM creases
