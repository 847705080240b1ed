SELECT name, player_id, season, match_number, team, balls_faced FROM scorecards
