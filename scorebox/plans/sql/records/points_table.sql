WITH sides AS (
    SELECT DISTINCT game, m.season, team, victor FROM roster JOIN matches m USING (game)
), results AS (
    SELECT
        season, team,
        count(*) AS played,
        count(*) FILTER (team = victor) AS won,
        count(*) FILTER (team <> victor AND game IN (SELECT game FROM sides WHERE team = victor))
            AS lost
    FROM sides
    GROUP BY season, team
), rates AS (
    SELECT
        s.season, team,
        6 * sum(total_runs) FILTER (team = team_batting)
            / nullif(sum(legal) FILTER (team = team_batting), 0) AS rate_for,
        6 * sum(total_runs) FILTER (team <> team_batting)
            / nullif(sum(legal) FILTER (team <> team_batting), 0) AS rate_against
    FROM sides s JOIN balls USING (game)
    GROUP BY s.season, team
)
SELECT
    season, team, played, won, lost,
    played - won - lost AS undecided,
    played + won - lost AS points,
    rate_for, rate_against,
    rate_for - rate_against AS net_run_rate,
    CAST(rank() OVER (PARTITION BY season ORDER BY played + won - lost DESC, won DESC) AS INT)
        AS place
FROM results LEFT JOIN rates USING (season, team)
