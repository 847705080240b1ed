SELECT name, player_id, season, match_number, team, position FROM scorecards
