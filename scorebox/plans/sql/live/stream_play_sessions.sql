WITH marked AS (
    SELECT *, epoch_us(bowled_at) - epoch_us(lag(bowled_at) OVER game) > 600000000 AS resumes
    FROM feed_messages
    WINDOW game AS (PARTITION BY season, match_number ORDER BY bowled_at)
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER game AS session_no
    FROM marked
    WINDOW game AS (PARTITION BY season, match_number ORDER BY bowled_at)
)
SELECT
    season, match_number,
    min(bowled_at) AS started_at, max(bowled_at) AS ended_at,
    count(*) AS messages,
    min(innings) AS first_innings, max(innings) AS last_innings
FROM numbered
GROUP BY season, match_number, session_no
