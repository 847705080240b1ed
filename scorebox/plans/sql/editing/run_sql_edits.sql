WITH decided AS (
    SELECT season, match_number, coalesce(eliminator, winner) AS winner, count(*) AS match_rows
    FROM db_match GROUP BY ALL
), outs AS (
    FROM db_wickets WHERE type <> 'retired hurt'
), recounted AS (
    SELECT season, match_number, (
        SELECT count(DISTINCT player_out) FROM outs o
        WHERE o.season = d.season AND o.match_number IS NOT DISTINCT FROM d.match_number
          AND o.team_batting = d.team_batting AND o.over = d.over AND o.number = d.number
    ) AS fallen
    FROM db_delivery d
)
SELECT m.season, m.match_number, winner, NULL::VARCHAR AS eliminator, match_rows,
       count(r.season) AS deliveries,
       (SELECT count(*) FROM outs o
        WHERE o.season = m.season AND o.match_number IS NOT DISTINCT FROM m.match_number)
           AS dismissals,
       coalesce(sum(fallen), 0)::BIGINT AS wickets
FROM decided m
LEFT JOIN recounted r ON r.season = m.season AND r.match_number IS NOT DISTINCT FROM m.match_number
WHERE winner IS DISTINCT FROM 'no result'
GROUP BY m.season, m.match_number, winner, match_rows
