SELECT table_name, season, count(*) AS row_count
FROM (
    SELECT table_name, season FROM built_rows
    UNION ALL SELECT 'player', NULL FROM people
    UNION ALL SELECT 'my_matches', season FROM db_match
)
GROUP BY ALL
