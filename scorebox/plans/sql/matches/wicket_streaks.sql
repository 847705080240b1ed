WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY game, team_batting, bowler ORDER BY ball_no)
        - row_number() OVER (PARTITION BY game, team_batting, bowler, credited > 0 ORDER BY ball_no)
            AS island
    FROM balls
)
SELECT
    season, match_number, team_batting, bowler,
    arg_min("over", ball_no) AS first_over,
    arg_min(number, ball_no) AS first_number,
    CAST(count(*) AS INT) AS length,
    count(*) >= 3 AS hat_trick
FROM islands
WHERE credited > 0
GROUP BY season, match_number, team_batting, bowler, island
HAVING count(*) >= 2
