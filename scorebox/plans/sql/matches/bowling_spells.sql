WITH marked AS (
    SELECT *, coalesce("over" - lag("over") OVER own > 2, true) AS begins
    FROM balls
    WINDOW own AS (PARTITION BY game, team_batting, bowler ORDER BY ball_no)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (begins) OVER own AS INT) AS spell_no
    FROM marked
    WINDOW own AS (PARTITION BY game, team_batting, bowler ORDER BY ball_no)
)
SELECT
    season, match_number, team_batting, bowler, spell_no,
    min("over") AS first_over,
    max("over") AS last_over,
    CAST(sum(counted) AS BIGINT) AS balls,
    CAST(sum(charged) AS BIGINT) AS runs_conceded,
    count(*) FILTER (charged = 0) AS dots,
    CAST(sum(credited) AS BIGINT) AS wickets
FROM numbered
GROUP BY season, match_number, team_batting, bowler, spell_no
