WITH roles AS (
    SELECT
        season, match_number,
        unnest([batter, bowler]) AS player_id,
        unnest([true, false]) AS batting,
        coalesce(runs.batter, 0) AS bat_runs,
        wides + noballs AS illegal_runs,
        1 - CAST(wides > 0 AS INT) - CAST(noballs > 0 AS INT) AS counted,
        coalesce(len([1 FOR w IN wickets IF w.kind IS DISTINCT FROM 'run out']), 0) AS credited
    FROM feed_current
    WHERE innings IN (0, 1)
)
SELECT
    season, match_number, player_id, name,
    CAST(sum(if(batting, bat_runs, 0)) AS BIGINT) AS runs_scored,
    CAST(sum(if(batting, counted, 0)) AS BIGINT) AS balls_faced,
    CAST(sum(if(batting, 0, counted)) AS BIGINT) AS balls_delivered,
    CAST(sum(if(batting, 0, bat_runs + illegal_runs)) AS BIGINT) AS runs_conceded,
    CAST(sum(if(batting, 0, credited)) AS BIGINT) AS wickets
FROM roles LEFT JOIN people ON identifier = player_id
WHERE player_id IS NOT NULL
GROUP BY season, match_number, player_id, name
