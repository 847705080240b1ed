WITH kinds AS (
    SELECT
        player_out,
        count(*) FILTER (type = 'caught') AS caught,
        count(*) FILTER (type = 'bowled') AS bowled,
        count(*) FILTER (type = 'lbw') AS lbw,
        count(*) FILTER (type = 'stumped') AS stumped,
        count(*) FILTER (type = 'run out') AS run_out,
        count(*) FILTER (type NOT IN ('caught', 'bowled', 'lbw', 'stumped', 'run out')) AS other
    FROM dismissals
    GROUP BY player_out
), worst AS (
    SELECT player_out, bowler, count(*) AS times
    FROM dismissals
    WHERE type <> 'run out'
    GROUP BY player_out, bowler
    QUALIFY row_number() OVER (PARTITION BY player_out ORDER BY times DESC, bowler) = 1
)
SELECT kinds.*, bowler AS nemesis, coalesce(times, 0) AS nemesis_count
FROM kinds LEFT JOIN worst USING (player_out)
