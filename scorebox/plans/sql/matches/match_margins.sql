SELECT
    m.season, m.match_number, winner,
    CASE WHEN score_after >= target_runs THEN chasing
         WHEN score_after = target_runs - 1 THEN 'tie'
         ELSE batting_first END AS winner_by_balls,
    CASE WHEN score_after < target_runs - 1 THEN target_runs - 1 - score_after END AS by_runs,
    CASE WHEN score_after >= target_runs THEN 10 - coalesce(lost, 0) END AS by_wickets,
    CASE WHEN score_after >= target_runs
         THEN CAST(round(10 * target_overs) - 4 * floor(target_overs) AS BIGINT) - legal_after
         END AS balls_left,
    winner_by_balls IS NOT DISTINCT FROM winner AS agrees
FROM balls JOIN matches m USING (game)
LEFT JOIN (
    SELECT game, team_batting, count(*) AS lost
    FROM dismissals
    WHERE type NOT IN ('retired hurt', 'retired not out')
    GROUP BY ALL
) USING (game, team_batting)
WHERE team_batting = chasing AND target_runs IS NOT NULL
QUALIFY ball_no = max(ball_no) OVER (PARTITION BY game)
