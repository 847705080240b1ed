SELECT table_name, r.season, count(*) AS rows_before, count(*) FILTER (m.game IS NULL) AS rows_after
FROM stored_rows r
LEFT JOIN matches m ON m.game = json_array(r.season, r.match_number) AND m.winner = 'no result'
GROUP BY ALL
