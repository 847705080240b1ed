SELECT
    b.bowler, f.id AS fielder, pb.name AS bowler_name, pf.name AS fielder_name,
    count(*) AS balls, min(m.start_date) AS first_date
FROM balls b
JOIN fielder_rows f USING (ball_key)
LEFT JOIN matches m ON m.game = b.game
LEFT JOIN people pb ON pb.identifier = b.bowler
LEFT JOIN people pf ON pf.identifier = f.id
WHERE ball_key IN (SELECT ball_key FROM wicket_rows WHERE type = 'caught')
GROUP BY ALL
HAVING count(*) >= 2
