WITH progress AS (
    SELECT *, sum(runs) OVER own AS own_score, CAST(sum(counted) OVER own AS BIGINT) AS balls_faced
    FROM balls
    WINDOW own AS (PARTITION BY game, team_batting, batter ORDER BY ball_no)
), reached AS (
    SELECT *
    FROM progress JOIN (VALUES (50), (100)) marks(milestone) ON own_score >= milestone
    QUALIFY ball_no = min(ball_no) OVER (PARTITION BY game, team_batting, batter, milestone)
)
SELECT
    season, match_number, team_batting, batter, milestone, "over", number, balls_faced,
    CAST(rank() OVER (PARTITION BY season, milestone ORDER BY balls_faced) AS INT) AS season_rank
FROM reached
