WITH held AS (
    SELECT
        season, match_number,
        count(*) FILTER (table_name = 'db_roster') AS players,
        count(*) FILTER (table_name = 'db_delivery') AS deliveries,
        count(*) FILTER (table_name = 'db_wickets') AS dismissals,
        count(*) FILTER (table_name = 'db_extras') AS extra_balls,
        count(*) FILTER (table_name = 'db_fielders') AS fielders,
        CAST(coalesce(sum(CAST(whole ->> 'total_runs' AS INT)), 0) AS BIGINT) AS total_runs
    FROM (SELECT DISTINCT * FROM stored_rows)
    GROUP BY season, match_number
)
SELECT
    season, match_number,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN count(*) OVER game = 2 THEN 'replaced'
         ELSE 'inserted' END AS action,
    players, deliveries, dismissals, extra_balls, fielders, total_runs
FROM (SELECT * FROM held UNION ALL BY NAME SELECT * FROM built_contents)
WINDOW game AS (PARTITION BY season, match_number)
QUALIFY row_number() OVER (game ORDER BY file_id NULLS LAST) = 1
