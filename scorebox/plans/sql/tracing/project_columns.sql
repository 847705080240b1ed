SELECT
    player_id, game ->> 0 AS season, game ->> 1 AS match_number,
    * EXCLUDE (fixed, game, player_id)
FROM figures
WHERE NOT fixed
