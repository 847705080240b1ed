SELECT
    *,
    CAST(sum(deliveries) OVER (own RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS last_7_days,
    CAST(sum(deliveries) OVER (own RANGE INTERVAL 27 DAYS PRECEDING) AS BIGINT) AS last_28_days,
    CAST("day" - lag("day") OVER own - 1 AS INT) AS rest_days
FROM (
    SELECT bowler, start_date AS "day", count(*) AS deliveries
    FROM balls JOIN matches USING (game)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY bowler ORDER BY "day")
