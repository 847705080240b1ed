SELECT name, player_id, season, match_number, team, fours_conceded FROM scorecards
