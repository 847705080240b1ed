WITH tallies AS (
    SELECT table_name, season, count(*) AS at_first,
           count(*) FILTER (NOT EXISTS (
               FROM db_match m
               WHERE m.city IS NULL AND m.season = t.season
                 AND m.match_number IS NOT DISTINCT FROM t.match_number
           )) AS kept
    FROM (
        SELECT 'match' AS table_name, season, match_number FROM db_match
        UNION ALL SELECT 'delivery', season, match_number FROM db_delivery
        UNION ALL SELECT 'wickets', season, match_number FROM db_wickets
    ) t
    GROUP BY table_name, season
), seen(transaction_no, table_name, season, inside, outside, afterwards) AS (
    SELECT 1, table_name, season, kept, at_first, kept FROM tallies
    UNION ALL SELECT 2, table_name, season, if(season LIKE '%/%', 0, kept), kept, kept FROM tallies
    UNION ALL SELECT 3, table_name, season, 2 * kept, kept, kept FROM tallies
    UNION ALL SELECT 4, table_name, season, 0, kept, 0 FROM tallies
    UNION ALL SELECT 4, table_name, replace(season, '/', '-'), kept, 0, kept FROM tallies
)
SELECT transaction_no, table_name, season, sum(inside)::BIGINT AS rows_inside,
       sum(outside)::BIGINT AS rows_outside, sum(afterwards)::BIGINT AS rows_after
FROM seen GROUP BY ALL HAVING rows_inside + rows_outside + rows_after > 0
