SELECT name, player_id, season, match_number, team, sixes_conceded FROM scorecards
