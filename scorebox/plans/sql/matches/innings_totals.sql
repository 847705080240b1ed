SELECT
    season, match_number, team_batting,
    CAST(sum(total_runs) AS BIGINT) AS total_runs,
    CAST(sum(runs) AS BIGINT) AS bat_runs,
    CAST(sum(extras) AS BIGINT) AS extras,
    CAST(sum(wickets) AS BIGINT) AS wickets,
    CAST(sum(legal) AS BIGINT) AS legal_balls,
    concat(sum(legal) // 6, '.', sum(legal) % 6) AS overs,
    6 * sum(total_runs) / nullif(sum(legal), 0) AS run_rate
FROM balls
GROUP BY season, match_number, team_batting
