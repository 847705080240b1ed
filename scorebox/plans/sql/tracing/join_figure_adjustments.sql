SELECT
    season, match_number, bowler,
    count(*) AS deliveries,
    count(*) FILTER (wides > 0) AS wide_balls,
    count(*) FILTER (noballs > 0) AS no_balls,
    deliveries - wide_balls - no_balls AS balls_delivered,
    CAST(sum(runs) AS BIGINT) AS bat_runs,
    CAST(sum(charged) AS BIGINT) AS runs_conceded
FROM balls
GROUP BY season, match_number, bowler
