WITH RECURSIVE links AS (
    SELECT DISTINCT a.player_id, b.player_id AS mate FROM roster a JOIN roster b USING (game, team)
), origin AS (
    SELECT player_id FROM roster GROUP BY ALL ORDER BY count(DISTINCT game) DESC, player_id LIMIT 1
), reach(player_id, distance) USING KEY (player_id) AS (
    SELECT player_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT mate, distance + 1
    FROM reach JOIN links USING (player_id)
    WHERE mate NOT IN (SELECT player_id FROM recurring.reach)
)
SELECT player_id, (FROM origin) AS source, distance
FROM (SELECT DISTINCT player_id FROM roster) LEFT JOIN reach USING (player_id)
