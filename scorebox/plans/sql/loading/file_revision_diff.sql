WITH reissued AS (
    SELECT
        older.season, older.match_number,
        older.file_id AS old_file_id, newer.file_id AS new_file_id
    FROM sound_files older
    JOIN current_files newer
      ON (older.season, older.match_number) IS NOT DISTINCT FROM (newer.season, newer.match_number)
    WHERE older.age = 2
), versions AS (
    SELECT
        age, old_file_id, team_batting, "over", number, batter, runs,
        json_array(batter, bowler, non_striker, extras, runs, total_runs, wickets) AS content
    FROM sound_balls JOIN reissued ON file_id IN (old_file_id, new_file_id)
)
SELECT
    season, match_number, team_batting, "over", number,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    old_file_id, new_file_id,
    o.batter AS old_batter, n.batter AS new_batter, o.runs AS old_runs, n.runs AS new_runs
FROM (SELECT * FROM versions WHERE age = 2) o
FULL JOIN (SELECT * FROM versions WHERE age = 1) n USING (old_file_id, team_batting, "over", number)
JOIN reissued USING (old_file_id)
WHERE o.content IS DISTINCT FROM n.content
