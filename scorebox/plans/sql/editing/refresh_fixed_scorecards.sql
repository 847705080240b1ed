SELECT
    season, match_number, name, player_id, figure,
    max(amount) FILTER (NOT fixed) AS old_value,
    max(amount) FILTER (fixed) AS new_value
FROM scorecard_versions UNPIVOT INCLUDE NULLS (
    amount FOR figure IN (
        runs_scored, runs_conceded, wides, noballs, fours_scored, fours_conceded, sixes_scored,
        sixes_conceded, balls_faced, balls_delivered, wickets, "out", position
    )
)
GROUP BY season, match_number, name, player_id, figure
HAVING old_value IS DISTINCT FROM new_value
