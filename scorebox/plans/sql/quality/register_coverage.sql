WITH aliases AS (
    SELECT DISTINCT player_id, name FROM roster
), played AS (
    SELECT player_id, count(DISTINCT game) AS match_count, count(DISTINCT name) AS name_count
    FROM roster
    GROUP BY player_id
), shared AS (
    SELECT a.player_id, count(DISTINCT b.player_id) - 1 AS namesakes
    FROM aliases a JOIN aliases b USING (name)
    GROUP BY a.player_id
)
SELECT
    coalesce(identifier, player_id) AS player_id,
    CASE WHEN identifier IS NULL THEN 'unregistered' WHEN match_count IS NULL THEN 'unused'
         ELSE 'matched' END AS status,
    name AS register_name,
    coalesce(match_count, 0) AS match_count,
    coalesce(name_count, 0) AS name_count,
    coalesce(namesakes, 0) AS namesakes
FROM played JOIN shared USING (player_id) FULL JOIN people ON identifier = player_id
