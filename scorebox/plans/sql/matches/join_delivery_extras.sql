SELECT
    season, match_number, team_batting, "over", number, batter, bowler, runs, extras,
    byes, legbyes, noballs, penalty, wides, wides > 0 AS is_wide, noballs > 0 AS is_noball
FROM balls
WHERE has_extras
