WITH analyses AS (
    SELECT bowler, sum(counted) AS sent, sum(charged) AS given, sum(credited) AS taken
    FROM balls
    GROUP BY game, bowler
)
SELECT
    bowler AS player_id, name,
    count(*) AS innings,
    CAST(sum(sent) AS BIGINT) AS balls,
    CAST(sum(given) AS BIGINT) AS runs_conceded,
    CAST(sum(taken) AS BIGINT) AS wickets,
    CAST(max(taken) AS BIGINT) AS best_wickets,
    CAST(first(given ORDER BY taken DESC, given) AS BIGINT) AS best_runs,
    count(*) FILTER (taken >= 5) AS five_fors,
    CASE WHEN sum(sent) > 0 THEN 6 * sum(given) / sum(sent) END AS economy,
    sum(given) / nullif(sum(taken), 0) AS average
FROM analyses LEFT JOIN people ON identifier = bowler
GROUP BY bowler, name
