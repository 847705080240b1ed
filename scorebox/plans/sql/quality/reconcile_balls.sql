SELECT *
FROM (
    SELECT
        season, match_number, team_batting, "over", number,
        unnest(['total_runs', 'extras', 'wickets']) AS field,
        CAST(unnest([total_runs, extras, wickets]) AS BIGINT) AS stated,
        unnest([runs + extras, byes + legbyes + noballs + penalty + wides, coalesce(listed, 0)])
            AS derived
    FROM balls
    LEFT JOIN (SELECT ball_key, count(*) AS listed FROM wicket_rows GROUP BY ALL) USING (ball_key)
)
WHERE stated <> derived
