SELECT season, match_number, team_batting, player_id, "over", number, on_strike FROM first_creases
