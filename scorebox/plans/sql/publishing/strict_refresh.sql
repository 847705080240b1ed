WITH sizes AS (
    SELECT
        (SELECT count(*) FROM current_files) AS new_matches,
        (SELECT count(*) FROM built_delivery) AS new_balls,
        (SELECT count(*) FROM json_files ANTI JOIN current_files USING (file_id)) AS faulty
)
SELECT
    1 AS attempt, faulty = 0 AS published, faulty AS faulty_files,
    if(faulty = 0, new_matches, (SELECT count(*) FROM db_match)) AS match_rows,
    if(faulty = 0, new_balls, (SELECT count(*) FROM db_delivery)) AS delivery_rows
FROM sizes
UNION ALL
SELECT 2, true, 0, new_matches, new_balls FROM sizes
