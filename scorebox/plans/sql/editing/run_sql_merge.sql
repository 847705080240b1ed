-- A stored ball keeps as many rows as it had; a new one gets one.
SELECT f.*
FROM fixed_delivery f
LEFT JOIN db_delivery d
    ON d.season = f.season AND d.match_number IS NOT DISTINCT FROM f.match_number
    AND d.team_batting = f.team_batting AND d."over" = f."over" AND d.number = f.number
