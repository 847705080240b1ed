SELECT
    season, match_number, team_batting, "over", number, player_id, on_strike,
    CAST(2 * ball_no - CAST(on_strike AS INT) AS INT) AS appearance
FROM creases
