WITH RECURSIVE pointers AS (
    SELECT identifier, merged_into
    FROM people_changes
    QUALIFY merged_into IS NOT NULL AND row_number() OVER (
        PARTITION BY identifier ORDER BY changed_at DESC, change_id DESC
    ) = 1
), survivors AS (
    SELECT identifier, merged_into AS survivor
    FROM pointers
    WHERE merged_into NOT IN (SELECT identifier FROM pointers)
    UNION ALL
    SELECT p.identifier, survivor FROM pointers p JOIN survivors s ON p.merged_into = s.identifier
)
SELECT table_name, coalesce(survivor, identifier) AS id, count(*) AS uses
FROM (
    SELECT 'player_match' AS table_name, player_id AS identifier FROM db_roster
    UNION ALL SELECT 'delivery', unnest([batter, bowler, non_striker]) FROM db_delivery
    UNION ALL SELECT 'wickets', player_out FROM db_wickets
    UNION ALL SELECT 'fielder_wickets', id FROM db_fielders
)
LEFT JOIN survivors USING (identifier)
GROUP BY ALL
