SELECT name, player_id, season, match_number, team, runs_scored FROM scorecards
