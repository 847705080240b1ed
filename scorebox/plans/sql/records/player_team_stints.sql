WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY start_date, season, match_number NULLS FIRST, team
    ) AS n
    FROM (
        SELECT DISTINCT player_id, m.season, m.match_number, team, start_date
        FROM roster JOIN matches m USING (game)
        WHERE start_date IS NOT NULL
    )
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY player_id, team ORDER BY n) AS island
    FROM numbered
)
SELECT
    player_id,
    CAST(row_number() OVER career AS INT) AS stint_no,
    team,
    min(start_date) AS first_date,
    max(start_date) AS last_date,
    count(*) AS appearances,
    lag(team) OVER career AS previous_team
FROM islands
GROUP BY player_id, team, island
WINDOW career AS (PARTITION BY player_id ORDER BY min(n))
