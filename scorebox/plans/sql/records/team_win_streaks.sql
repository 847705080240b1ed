WITH results AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY team ORDER BY start_date, season, match_number NULLS FIRST)
            AS n
    FROM (SELECT DISTINCT *, unnest([batting_first, chasing]) AS team FROM matches)
    WHERE start_date IS NOT NULL AND team IS NOT NULL
), streaks AS (
    SELECT team, count(*) AS wins, min(start_date) AS began, max(start_date) AS ended, max(n) AS n
    FROM (
        SELECT *, n - row_number() OVER (PARTITION BY team ORDER BY n) AS island
        FROM results
        WHERE team = victor
    )
    GROUP BY team, island
)
SELECT
    team, played,
    coalesce(max(wins), 0) AS longest_streak,
    first(began ORDER BY wins DESC, n) AS streak_start,
    first(ended ORDER BY wins DESC, n) AS streak_end,
    coalesce(max(wins) FILTER (n = played), 0) AS current_streak
FROM (SELECT team, count(*) AS played FROM results GROUP BY team) LEFT JOIN streaks USING (team)
GROUP BY team, played
