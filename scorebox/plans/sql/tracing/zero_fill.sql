SELECT
    name, player_id, season, match_number, team,
    CAST(COLUMNS('(.*_scored|.*_conceded|balls_.*|wides|noballs|wickets)') AS BIGINT) AS '\1',
    "out", position
FROM scorecards
