SELECT name, player_id, season, match_number, team, runs_conceded, wides, noballs FROM scorecards
