SELECT
    season,
    if(row_number() OVER (ORDER BY season) <= count(*) OVER () // 2, 1, 2) AS finished_in_run,
    count(*) AS match_count,
    CAST(sum(players) AS BIGINT) AS players,
    CAST(sum(deliveries) AS BIGINT) AS deliveries,
    CAST(sum(dismissals) AS BIGINT) AS dismissals,
    CAST(sum(extra_balls) AS BIGINT) AS extra_balls,
    CAST(sum(fielders) AS BIGINT) AS fielders
FROM built_contents
GROUP BY season
