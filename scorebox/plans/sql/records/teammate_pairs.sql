WITH picks AS (
    SELECT *, count(*) OVER (PARTITION BY player_id) AS caps
    FROM (SELECT DISTINCT game, team, player_id FROM roster)
)
SELECT
    a.player_id AS player_a, b.player_id AS player_b,
    count(*) AS together,
    count(*) FILTER (team = victor) AS wins,
    count(*) / (a.caps + b.caps - count(*)) AS overlap
FROM picks a JOIN picks b USING (game, team) LEFT JOIN matches USING (game)
WHERE a.player_id < b.player_id
GROUP BY a.player_id, b.player_id, a.caps, b.caps
