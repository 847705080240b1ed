SELECT
    season, batter,
    count(*) AS row_count,
    CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
    count(*) FILTER (runs = 4) AS fours,
    count(*) FILTER (runs = 6) AS sixes
FROM fixed_delivery
GROUP BY season, batter
