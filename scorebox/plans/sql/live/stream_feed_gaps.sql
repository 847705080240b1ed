WITH absent AS (
    SELECT season, match_number, innings, "over", unnest(range(max(number))) AS number
    FROM ball_feed
    GROUP BY season, match_number, innings, "over"
    EXCEPT
    SELECT season, match_number, innings, "over", number FROM ball_feed
)
SELECT
    season, match_number, innings, "over",
    CAST(min(number) AS INT) AS first_missing, CAST(max(number) AS INT) AS last_missing
FROM (
    SELECT *, number - row_number() OVER (
        PARTITION BY season, match_number, innings, "over" ORDER BY number
    ) AS island
    FROM absent
)
GROUP BY season, match_number, innings, "over", island
