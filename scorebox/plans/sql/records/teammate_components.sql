WITH RECURSIVE links AS (
    SELECT DISTINCT a.player_id, b.player_id AS mate FROM roster a JOIN roster b USING (game, team)
), reach AS (
    SELECT player_id, player_id AS origin FROM links GROUP BY player_id HAVING min(mate) = player_id
    UNION
    SELECT mate, origin FROM reach JOIN links USING (player_id)
)
SELECT
    player_id,
    min(origin) AS component,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY player_id
