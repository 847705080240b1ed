SELECT
    time_bucket(INTERVAL 10 MINUTES, bowled_at) - to_minutes(minutes_back) AS window_start,
    count(*) AS messages,
    count(*) FILTER (len(wickets) > 0) AS wicket_messages,
    count(*) FILTER (delay > 600) AS late_messages,
    max(delay) AS max_delay
FROM (
    SELECT
        *,
        unnest([0, 10, 20]) AS minutes_back,
        (epoch_us(sent_at) - epoch_us(bowled_at)) / 1000000 AS delay
    FROM feed_messages
)
GROUP BY window_start
