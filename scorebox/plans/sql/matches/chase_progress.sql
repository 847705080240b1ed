SELECT
    b.season, b.match_number, team_batting, "over", number,
    target_runs - score_after AS runs_needed,
    CAST(6 * floor(target_overs) + round(10 * (target_overs - floor(target_overs))) AS BIGINT)
        - legal_after AS balls_left,
    wickets_after AS wickets_down,
    CASE WHEN runs_needed > 0 AND balls_left > 0 THEN 6 * runs_needed / balls_left END
        AS required_rate
FROM balls b JOIN matches USING (game)
WHERE team_batting = chasing AND target_runs IS NOT NULL AND target_overs IS NOT NULL
