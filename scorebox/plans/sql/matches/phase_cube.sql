SELECT
    season, team_batting, phase,
    CAST(sum(legal) AS BIGINT) AS legal_balls,
    CAST(sum(total_runs) AS BIGINT) AS total_runs,
    CAST(sum(wickets) AS BIGINT) AS wickets,
    count(*) FILTER (runs IN (4, 6)) AS boundaries,
    count(DISTINCT batter) AS batters,
    6 * sum(total_runs) / nullif(sum(legal), 0) AS run_rate
FROM (
    SELECT
        *,
        CASE WHEN "over" < 6 THEN 'powerplay' WHEN "over" < 15 THEN 'middle' ELSE 'death' END
            AS phase
    FROM balls
)
GROUP BY CUBE (season, team_batting, phase)
HAVING count(*) > 0
