WITH paired AS (
    SELECT *, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b
    FROM balls
), islands AS (
    SELECT *, ball_no - row_number() OVER (
        PARTITION BY game, team_batting, player_a, player_b ORDER BY ball_no
    ) AS island
    FROM paired
)
SELECT
    season, match_number, team_batting,
    CAST(row_number() OVER (PARTITION BY season, match_number, team_batting ORDER BY min(ball_no))
        AS INT) AS stand_no,
    player_a, player_b,
    count(*) AS deliveries,
    CAST(sum(total_runs) AS BIGINT) AS total_runs,
    CAST(sum(if(batter = player_a, runs, 0)) AS BIGINT) AS runs_a,
    CAST(sum(if(batter = player_b, runs, 0)) AS BIGINT) AS runs_b,
    arg_max(wickets, ball_no) > 0 AS broken
FROM islands
GROUP BY season, match_number, team_batting, player_a, player_b, island
