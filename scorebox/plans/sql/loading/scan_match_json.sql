SELECT
    file_id, season,
    CAST(coalesce(list_count(innings), 0) AS INT) AS innings_count,
    CAST(coalesce(delivery_count, 0) AS INT) AS delivery_count,
    CAST(coalesce(bat_runs, 0) AS BIGINT) AS bat_runs,
    CAST(coalesce(list_count(map_values(registry)), 0) AS INT) AS registry_size,
    [sheet.key FOR sheet IN map_entries(info.players) IF sheet.value IS NOT NULL][-1] AS last_sheet
FROM readable_files
LEFT JOIN (
    SELECT file_id, count(ball) AS delivery_count, sum(ball.runs.batter) AS bat_runs
    FROM file_balls
    GROUP BY file_id
) USING (file_id)
