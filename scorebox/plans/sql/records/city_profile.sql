SELECT
    city,
    count(*) AS match_count,
    avg(total) AS mean_total,
    quantile_cont(total, 0.5) AS median_total,
    quantile_cont(total, 0.9) AS p90_total,
    count(*) FILTER (chase_won) AS chases_won
FROM (
    SELECT
        game,
        nullif(lower(trim(city, ' ')), '') AS city,
        victor = chasing AS chase_won,
        CAST(sum(total_runs) AS DOUBLE) AS total
    FROM balls JOIN matches USING (game)
    WHERE team_batting = batting_first
    GROUP BY ALL
)
GROUP BY city
