SELECT
    *,
    CAST(row_number() OVER career AS INT) AS innings_no,
    CAST(sum(score) OVER career - score AS BIGINT) AS runs_before,
    avg(score) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
FROM (
    SELECT batter, m.season, m.match_number, start_date, CAST(sum(runs) AS BIGINT) AS score
    FROM balls JOIN matches m USING (game)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
WINDOW career AS (PARTITION BY batter ORDER BY start_date, season, match_number NULLS FIRST)
