SELECT table_name, season, count(*) AS rows_before, count(DISTINCT whole) AS rows_after
FROM stored_rows
GROUP BY ALL
