WITH once AS (
    SELECT table_name, season, match_number, count(*) - 1 AS copies
    FROM stored_rows
    GROUP BY table_name, season, match_number, whole
), details AS (
    SELECT 'db_wickets' AS table_name, season, match_number, ball_key FROM wicket_rows
    UNION ALL SELECT 'db_extras', season, match_number, ball_key FROM extras_rows
    UNION ALL SELECT 'db_fielders', season, match_number, ball_key FROM fielder_rows
), findings AS (
    SELECT table_name, 'copy' AS rule, season, match_number, copies AS bad FROM once
    UNION ALL
    SELECT table_name, 'no_match', season, match_number, 1
    FROM once
    WHERE json_array(season, match_number) NOT IN (SELECT game FROM matches)
    UNION ALL
    SELECT table_name, 'no_ball', season, match_number, 1
    FROM details ANTI JOIN balls USING (ball_key)
    UNION ALL
    SELECT 'db_fielders', 'no_dismissal', season, match_number, 1
    FROM fielder_rows ANTI JOIN wicket_rows USING (ball_key)
    UNION ALL
    SELECT 'db_delivery', 'not_on_roster', season, match_number, 1
    FROM balls
    LEFT JOIN (SELECT game, list(player_id) AS picked FROM roster GROUP BY game) USING (game)
    WHERE list_has_all(picked, [batter, bowler, non_striker]) IS NOT TRUE
)
SELECT table_name, rule, season, match_number, CAST(sum(bad) AS BIGINT) AS bad_rows
FROM findings
GROUP BY ALL
HAVING sum(bad) > 0
