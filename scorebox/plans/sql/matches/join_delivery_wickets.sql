SELECT
    season, match_number, team_batting, "over", number, player_out, type, batter, bowler,
    type <> 'run out' AS credited,
    (SELECT string_agg(id, ',' ORDER BY id) FROM fielder_rows f WHERE f.ball_key = d.ball_key)
        AS fielders
FROM dismissals d
