SELECT
    season, batter,
    count(*) AS deliveries,
    CAST(sum(runs) AS BIGINT) AS runs,
    sum(par) AS par_runs,
    sum(runs) / nullif(sum(par), 0) AS par_ratio
FROM (
    SELECT *, avg(runs) OVER (PARTITION BY season, "over", wickets_after - wickets) AS par
    FROM balls
)
GROUP BY season, batter
