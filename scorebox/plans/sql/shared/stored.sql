-- The stored tables without their copies. `game` and `ball_key` are keys as text, never null.
matches AS (
    SELECT DISTINCT
        *, json_array(season, match_number) AS game, coalesce(eliminator, winner) AS victor
    FROM db_match
),
roster AS (SELECT DISTINCT *, json_array(season, match_number) AS game FROM db_roster),
extras_rows AS (
    SELECT DISTINCT
        *, json_array(season, match_number) AS game,
        json_array(season, match_number, team_batting, "over", number) AS ball_key
    FROM db_extras
),
wicket_rows AS (
    SELECT DISTINCT
        *, json_array(season, match_number) AS game,
        json_array(season, match_number, team_batting, "over", number) AS ball_key
    FROM db_wickets
),
fielder_rows AS (
    SELECT DISTINCT
        *, json_array(season, match_number) AS game,
        json_array(season, match_number, team_batting, "over", number) AS ball_key
    FROM db_fielders
),
stored_rows AS (
    SELECT 'db_match' AS table_name, season, match_number, to_json(t) AS whole FROM db_match t
    UNION ALL SELECT 'db_roster', season, match_number, to_json(t) FROM db_roster t
    UNION ALL SELECT 'db_delivery', season, match_number, to_json(t) FROM db_delivery t
    UNION ALL SELECT 'db_wickets', season, match_number, to_json(t) FROM db_wickets t
    UNION ALL SELECT 'db_extras', season, match_number, to_json(t) FROM db_extras t
    UNION ALL SELECT 'db_fielders', season, match_number, to_json(t) FROM db_fielders t
),
final_fixes AS (
    SELECT *
    FROM delivery_fixes
    QUALIFY row_number() OVER (
        PARTITION BY season, match_number, team_batting, "over", number
        ORDER BY fixed_at DESC, fix_id DESC
    ) = 1
),
fixed_delivery AS (
    SELECT
        season, match_number, team_batting, "over", number,
        batter, bowler, non_striker, extras, runs, total_runs, wickets,
        coalesce(max(match_id) OVER ball, season || ' ' || coalesce(match_number, 'None'))
            AS match_id
    FROM (SELECT * FROM db_delivery UNION ALL BY NAME SELECT * FROM final_fixes)
    WINDOW ball AS (PARTITION BY season, match_number, team_batting, "over", number)
    QUALIFY row_number() OVER (ball ORDER BY fix_id NULLS LAST) = 1 AND deleted IS NOT TRUE
),
-- Every ball with its extras and credited wickets, both as stored and after the fixes.
ball_versions AS NOT MATERIALIZED (
    SELECT
        d.*,
        e.ball_key IS NOT NULL AS has_extras,
        coalesce(e.byes, 0) AS byes,
        coalesce(e.legbyes, 0) AS legbyes,
        coalesce(e.noballs, 0) AS noballs,
        coalesce(e.penalty, 0) AS penalty,
        coalesce(e.wides, 0) AS wides,
        CAST(coalesce(e.wides <= 0 AND e.noballs <= 0, true) AS INT) AS legal,
        1 - coalesce(CAST(e.wides > 0 AS INT) + CAST(e.noballs > 0 AS INT), 0) AS counted,
        coalesce(d.runs, 0) + coalesce(e.wides + e.noballs, 0) AS charged,
        coalesce(w.credited, 0) AS credited
    FROM (
        SELECT DISTINCT
            *, json_array(season, match_number) AS game,
            json_array(season, match_number, team_batting, "over", number) AS ball_key
        FROM (
            SELECT false AS fixed, * FROM db_delivery UNION ALL SELECT true, * FROM fixed_delivery
        )
    ) d
    LEFT JOIN extras_rows e ON e.ball_key = d.ball_key
    LEFT JOIN (
        SELECT ball_key, count(*) AS credited FROM wicket_rows WHERE type <> 'run out' GROUP BY ALL
    ) w ON w.ball_key = d.ball_key
),
balls AS (
    SELECT
        * EXCLUDE (fixed),
        CAST(sum(total_runs) OVER so_far AS BIGINT) AS score_after,
        CAST(sum(wickets) OVER so_far AS BIGINT) AS wickets_after,
        CAST(sum(legal) OVER so_far AS BIGINT) AS legal_after,
        row_number() OVER so_far AS ball_no
    FROM ball_versions
    WHERE NOT fixed
    WINDOW so_far AS (PARTITION BY game, team_batting ORDER BY "over", number)
),
dismissals AS (
    SELECT w.*, b.batter, b.bowler, b.score_after FROM wicket_rows w JOIN balls b USING (ball_key)
),
creases AS (
    SELECT *, batter AS player_id, true AS on_strike FROM balls
    UNION ALL SELECT *, non_striker, false FROM balls
),
first_creases AS (
    SELECT *
    FROM creases
    QUALIFY row_number() OVER (
        PARTITION BY game, team_batting, player_id ORDER BY ball_no, on_strike DESC
    ) = 1
),
figure_parts AS (
    SELECT
        fixed, game, batter AS player_id, runs AS runs_scored, counted AS balls_faced,
        runs = 4 AS fours_scored, runs = 6 AS sixes_scored
    FROM ball_versions
    UNION ALL BY NAME
    SELECT
        fixed, game, bowler AS player_id, charged AS runs_conceded, wides, noballs,
        counted AS balls_delivered, credited AS wickets,
        runs = 4 AS fours_conceded, runs = 6 AS sixes_conceded
    FROM ball_versions
    UNION ALL BY NAME
    SELECT fixed, b.game, player_out AS player_id, 1 AS "out"
    FROM wicket_rows JOIN ball_versions b USING (ball_key)
    UNION ALL BY NAME
    SELECT fixed, game, player_id, row_number() OVER (
        PARTITION BY fixed, game, team_batting ORDER BY min(("over", number, crease))
    ) AS position
    FROM (
        SELECT *, unnest([batter, non_striker]) AS player_id, unnest([1, 2]) AS crease
        FROM ball_versions
    )
    WHERE player_id IS NOT NULL
    GROUP BY fixed, game, team_batting, player_id
),
figures AS (
    SELECT
        fixed, game, player_id,
        CAST(coalesce(sum(runs_scored), 0) AS BIGINT) AS runs_scored,
        CAST(coalesce(sum(runs_conceded), 0) AS BIGINT) AS runs_conceded,
        CAST(coalesce(sum(wides), 0) AS BIGINT) AS wides,
        CAST(coalesce(sum(noballs), 0) AS BIGINT) AS noballs,
        count(*) FILTER (fours_scored) AS fours_scored,
        count(*) FILTER (fours_conceded) AS fours_conceded,
        count(*) FILTER (sixes_scored) AS sixes_scored,
        count(*) FILTER (sixes_conceded) AS sixes_conceded,
        CAST(coalesce(sum(balls_faced), 0) AS BIGINT) AS balls_faced,
        CAST(coalesce(sum(balls_delivered), 0) AS BIGINT) AS balls_delivered,
        CAST(coalesce(sum(wickets), 0) AS BIGINT) AS wickets,
        coalesce(max("out"), 0) AS "out",
        CAST(min(position) AS INT) AS position
    FROM figure_parts
    GROUP BY fixed, game, player_id
),
roster_figures AS (
    SELECT * EXCLUDE (game)
    FROM (SELECT *, unnest([false, true]) AS fixed FROM roster)
    LEFT JOIN figures USING (fixed, game, player_id)
),
scorecard_versions AS (
    SELECT
        fixed, name, player_id, season, match_number, team,
        CAST(coalesce(COLUMNS('(.*_scored|.*_conceded|balls_.*|wides|noballs|wickets|out)'), 0)
            AS INT) AS '\1',
        position
    FROM roster_figures
),
scorecards AS (SELECT * EXCLUDE (fixed) FROM scorecard_versions WHERE NOT fixed)
