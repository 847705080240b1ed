SELECT
    season, match_number, team_batting, player_id,
    CAST(row_number() OVER (PARTITION BY game, team_batting ORDER BY ball_no, on_strike DESC)
        AS INT) AS position,
    "over" AS entry_over,
    number AS entry_number,
    score_after - total_runs AS entry_score,
    wickets_after - wickets AS entry_wickets
FROM first_creases
