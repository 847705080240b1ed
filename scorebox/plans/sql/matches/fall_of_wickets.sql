SELECT
    season, match_number, team_batting,
    CAST(row_number() OVER fallen AS INT) AS wicket_no,
    "over", number, player_out, type,
    score_after AS score,
    score_after - lag(score_after, 1, 0) OVER fallen AS runs_added
FROM dismissals
WINDOW fallen AS (PARTITION BY game, team_batting ORDER BY "over", number, player_out, type)
