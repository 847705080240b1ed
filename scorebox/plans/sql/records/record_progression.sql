WITH scores AS (
    SELECT
        m.season, m.match_number, team_batting, batter, start_date,
        CAST(sum(runs) AS BIGINT) AS score
    FROM balls JOIN matches m USING (game)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    max(score) OVER (history RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
        AS previous_record
FROM (SELECT unnest(['all', 'team']) AS scope, * FROM scores)
WINDOW history AS (PARTITION BY scope, if(scope = 'team', team_batting, '') ORDER BY start_date)
QUALIFY score = max(score) OVER history AND (score <= previous_record) IS NOT TRUE
