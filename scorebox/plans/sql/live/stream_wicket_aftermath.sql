SELECT
    w.season, w.match_number, w.innings, w.over, w.number, w.bowled_at,
    count(f.event_id) AS next_balls,
    CAST(coalesce(sum(f.runs.total), 0) AS BIGINT) AS next_runs,
    CAST(coalesce(sum(f.wicket_count), 0) AS BIGINT) AS next_wickets
FROM feed_current w
LEFT JOIN feed_current f
  ON f.season = w.season AND f.match_number IS NOT DISTINCT FROM w.match_number
 AND f.innings = w.innings
 AND epoch_us(f.bowled_at) - epoch_us(w.bowled_at) BETWEEN 1 AND 300000000
WHERE w.wicket_count > 0
GROUP BY ALL
