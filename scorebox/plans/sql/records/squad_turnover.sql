WITH squads AS (
    SELECT
        team, season,
        list(DISTINCT player_id) AS squad,
        count(DISTINCT player_id) FILTER (season = debut) AS debutants
    FROM (SELECT *, min(season) OVER (PARTITION BY player_id) AS debut FROM roster)
    GROUP BY team, season
), compared AS (
    SELECT *, lag(season) OVER own AS previous_season, coalesce(lag(squad) OVER own, []) AS former
    FROM squads
    WINDOW own AS (PARTITION BY team ORDER BY season)
)
SELECT
    team, season, previous_season,
    len(squad) AS squad_size,
    len(list_intersect(squad, former)) AS kept,
    squad_size - kept AS joined,
    len(former) - kept AS departed,
    debutants
FROM compared
