SELECT
    season, match_number, team_batting, "over",
    arg_min(bowler, number) AS bowler,
    CAST(sum(total_runs) AS BIGINT) AS total_runs,
    CAST(sum(wickets) AS BIGINT) AS wickets,
    CAST(sum(legal) AS BIGINT) AS legal_balls,
    CAST(sum(charged) AS BIGINT) AS conceded,
    sum(charged) = 0 AND sum(legal) >= 6 AS maiden,
    arg_max(score_after, number) AS runs_so_far,
    arg_max(wickets_after, number) AS wickets_so_far
FROM balls
GROUP BY season, match_number, team_batting, "over"
