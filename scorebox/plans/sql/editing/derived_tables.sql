SELECT
    season, batter, name,
    CAST(sum(runs) AS BIGINT) AS runs,
    count(*) FILTER (runs = 6) AS sixes,
    count(DISTINCT game) AS match_count
FROM balls LEFT JOIN people ON identifier = batter
GROUP BY season, batter, name
