SELECT
    f.season, id AS player_id,
    count(*) AS involvements,
    count(*) FILTER (list_contains(kinds, 'caught')) AS catches,
    count(*) FILTER (list_contains(kinds, 'stumped')) AS stumpings,
    count(*) FILTER (list_contains(kinds, 'run out')) AS run_outs,
    count(*) FILTER (list_contains(picked, id) IS NOT TRUE) AS as_substitute
FROM fielder_rows f
LEFT JOIN (SELECT ball_key, list(type) AS kinds FROM wicket_rows GROUP BY ALL) USING (ball_key)
LEFT JOIN (SELECT game, list(player_id) AS picked FROM roster GROUP BY ALL) USING (game)
GROUP BY f.season, id
