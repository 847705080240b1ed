WITH totals AS (
    SELECT season, 'runs' AS board, batter AS player_id, sum(runs) AS total FROM balls GROUP BY ALL
    UNION ALL SELECT season, 'sixes', batter, count(*) FILTER (runs = 6) FROM balls GROUP BY ALL
    UNION ALL SELECT season, 'wickets', bowler, sum(credited) FROM balls GROUP BY ALL
)
SELECT
    season, board, player_id, name,
    CAST(total AS BIGINT) AS total,
    CAST(rank() OVER (PARTITION BY season, board ORDER BY total DESC) AS INT) AS place
FROM totals LEFT JOIN people ON identifier = player_id
WHERE total > 0
QUALIFY place <= 10
