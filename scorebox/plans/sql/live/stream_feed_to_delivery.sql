SELECT
    season, match_number, innings, team_batting, "over", number, event_id,
    batter, bowler, non_striker,
    c.runs.extras AS extras, c.runs.batter AS runs, c.runs.total AS total_runs,
    CAST(wicket_count AS INT) AS wickets,
    season || ' ' || coalesce(match_number, 'None') AS match_id
FROM feed_current c
WHERE innings IN (0, 1)
