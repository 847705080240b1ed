SELECT name, player_id, season, match_number, team, "out" FROM scorecards
