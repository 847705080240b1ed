SELECT step, table_name, season, count(*) AS row_count
FROM (
    SELECT
        unnest(if(total_runs = 0, [0, 3], [0, 1, 2, 3])) AS step, 'delivery' AS table_name, season
    FROM db_delivery
    UNION ALL
    SELECT unnest(if(winner = 'no result', [0, 1], [0, 1, 2, 3])), 'match', season FROM db_match
)
GROUP BY ALL
