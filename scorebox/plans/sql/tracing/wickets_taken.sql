SELECT name, player_id, season, match_number, team, wickets FROM scorecards
