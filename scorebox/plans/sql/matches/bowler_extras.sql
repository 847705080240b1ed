SELECT
    season, match_number, bowler,
    CAST(sum(byes) AS BIGINT) AS byes,
    CAST(sum(legbyes) AS BIGINT) AS legbyes,
    CAST(sum(noballs) AS BIGINT) AS noballs,
    CAST(sum(penalty) AS BIGINT) AS penalty,
    CAST(sum(wides) AS BIGINT) AS wides,
    count(*) FILTER (wides > 0) AS wide_balls,
    count(*) FILTER (noballs > 0) AS no_balls
FROM balls
WHERE has_extras
GROUP BY season, match_number, bowler
