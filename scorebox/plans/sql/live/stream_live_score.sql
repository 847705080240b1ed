SELECT
    season, match_number, innings,
    arg_min(team_batting, age) AS team_batting,
    arg_min("over", age) AS last_over,
    arg_min(number, age) AS last_number,
    CAST(coalesce(sum(runs.total), 0) AS BIGINT) AS score,
    CAST(coalesce(sum(runs.total) FILTER (age <= 12), 0) AS BIGINT) AS recent_runs,
    CAST(sum(wicket_count) AS BIGINT) AS wickets,
    count(*) FILTER (wides <= 0 AND noballs <= 0) AS legal_balls,
    6 * score / nullif(legal_balls, 0) AS run_rate
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY season, match_number, innings ORDER BY "over" DESC, number DESC
    ) AS age
    FROM feed_current
    WHERE innings IN (0, 1)
)
GROUP BY season, match_number, innings
