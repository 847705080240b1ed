SELECT object_name, season, kind, count(present) AS row_count
FROM (VALUES ('match', 'table'), ('delivery', 'table'), ('boundaries', 'table'), ('sixes', 'view'))
    objects(object_name, kind)
LEFT JOIN (
    SELECT 'match' AS object_name, season, true AS present FROM db_match
    UNION ALL
    SELECT 'match', season, true
    FROM (SELECT DISTINCT season, game FROM balls) ANTI JOIN matches USING (game)
    UNION ALL SELECT 'delivery', season, true FROM db_delivery
    UNION ALL SELECT 'boundaries', season, true FROM db_delivery WHERE runs IN (4, 6)
    UNION ALL SELECT 'sixes', season, true FROM db_delivery WHERE runs = 6
) USING (object_name)
GROUP BY ALL
