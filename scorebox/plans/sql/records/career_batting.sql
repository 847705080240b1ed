WITH scores AS (
    SELECT
        game, player_id,
        sum(if(on_strike, runs, 0)) AS score,
        sum(if(on_strike, counted, 0)) AS faced,
        EXISTS (FROM dismissals d WHERE d.game = c.game AND d.player_out = c.player_id) AS was_out
    FROM creases c
    GROUP BY game, player_id
)
SELECT
    player_id, name,
    count(*) AS innings,
    count(*) FILTER (was_out) AS outs,
    CAST(sum(score) AS BIGINT) AS runs,
    CAST(max(score) AS BIGINT) AS highest,
    count(*) FILTER (score BETWEEN 50 AND 99) AS fifties,
    count(*) FILTER (score >= 100) AS hundreds,
    count(*) FILTER (score = 0 AND was_out) AS ducks,
    CAST(sum(faced) AS BIGINT) AS balls,
    sum(score) / nullif(count(*) FILTER (was_out), 0) AS average,
    CASE WHEN sum(faced) > 0 THEN 100 * sum(score) / sum(faced) END AS strike_rate
FROM scores LEFT JOIN people ON identifier = player_id
GROUP BY player_id, name
