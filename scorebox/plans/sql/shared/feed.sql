-- The live feed: each message once, and the current message of each ball.
feed_messages AS (SELECT DISTINCT * FROM ball_feed),
feed_current AS (
    SELECT
        *,
        coalesce(len(wickets), 0) AS wicket_count,
        coalesce(extras.wides, 0) AS wides,
        coalesce(extras.noballs, 0) AS noballs
    FROM feed_messages
    QUALIFY row_number() OVER (
        PARTITION BY season, match_number, innings, "over", number
        ORDER BY sent_at DESC, event_id DESC
    ) = 1
)
