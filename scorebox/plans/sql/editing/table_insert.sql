SELECT
    season, team_batting,
    count(*) AS row_count,
    CAST(sum(total_runs) AS BIGINT) AS total_runs,
    count(DISTINCT json_array(match_number)) AS match_count
FROM (
    SELECT * FROM db_delivery
    UNION ALL
    SELECT * FROM built_delivery
    WHERE json_array(season, match_number) NOT IN (SELECT game FROM balls)
)
GROUP BY season, team_batting
