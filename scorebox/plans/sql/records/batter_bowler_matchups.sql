SELECT
    batter, bowler,
    count(DISTINCT game) AS match_count,
    CAST(sum(counted) AS BIGINT) AS balls,
    CAST(sum(runs) AS BIGINT) AS runs,
    count(*) FILTER (runs IN (4, 6)) AS boundaries,
    CAST(coalesce(sum(own), 0) AS BIGINT) AS dismissals,
    CASE WHEN sum(counted) > 0 THEN 100 * sum(runs) / sum(counted) END AS strike_rate
FROM balls
LEFT JOIN (
    SELECT ball_key, count(*) AS own
    FROM dismissals
    WHERE player_out = batter AND type <> 'run out'
    GROUP BY ball_key
) USING (ball_key)
GROUP BY batter, bowler
