-- The match files: which can be read, which rules they break, and the rows they give.
json_files AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS js
    FROM match_files
    WHERE ends_with(file_name, '.json')
),
well_typed_files AS (
    SELECT *
    FROM json_files
    WHERE json_type(js) = 'OBJECT' AND list_has_all(['OBJECT', 'NULL'], flatten([
        [json_type(js, '$.info')],
        [json_type(js, '$.info.event')],
        [json_type(js, '$.info.outcome')],
        [json_type(js, '$.info.players')],
        [json_type(js, '$.info.registry')],
        [json_type(js, '$.info.registry.people')],
        json_type(js, '$.innings[*]'),
        [json_type(js, '$.innings[1].target')],
        json_type(js, '$.innings[*].overs[*]'),
        json_type(js, '$.innings[*].overs[*].deliveries[*]'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].runs'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*]'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*].fielders[*]')
    ])) AND list_has_all(['ARRAY', 'NULL'], flatten([
        [json_type(js, '$.info.dates')],
        json_type(js, '$.info.players.*'),
        [json_type(js, '$.innings')],
        json_type(js, '$.innings[*].overs'),
        json_type(js, '$.innings[*].overs[*].deliveries'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*].fielders')
    ])) AND list_has_all(['VARCHAR', 'NULL'], flatten([
        [json_type(js, '$.info.event.stage')],
        [json_type(js, '$.info.city')],
        json_type(js, '$.info.dates[*]'),
        [json_type(js, '$.info.outcome.winner')],
        [json_type(js, '$.info.outcome.result')],
        [json_type(js, '$.info.outcome.eliminator')],
        json_type(js, '$.info.players.*[*]'),
        json_type(js, '$.info.registry.people.*'),
        json_type(js, '$.innings[*].team'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].batter'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].bowler'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].non_striker'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*].kind'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*].player_out'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].wickets[*].fielders[*].name')
    ])) AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], flatten([
        [json_type(js, '$.innings[1].target.runs')],
        json_type(js, '$.innings[*].overs[*].over'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].runs.batter'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].runs.extras'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].runs.total'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras.byes'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras.legbyes'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras.noballs'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras.penalty'),
        json_type(js, '$.innings[*].overs[*].deliveries[*].extras.wides')
    ])) AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], flatten([
        [json_type(js, '$.innings[1].target.overs')]
    ])) AND list_has_all(['BIGINT', 'UBIGINT', 'VARCHAR', 'NULL'], flatten([
        [json_type(js, '$.info.season')],
        [json_type(js, '$.info.event.match_number')]
    ]))
),
parsed_files AS (
    SELECT file_id, file_name, received_at, from_json(js, '{
        "info": {
            "season": "VARCHAR",
            "event": {"match_number": "VARCHAR", "stage": "VARCHAR"},
            "city": "VARCHAR",
            "dates": ["VARCHAR"],
            "outcome": {"winner": "VARCHAR", "result": "VARCHAR", "eliminator": "VARCHAR"},
            "players": "MAP(VARCHAR, VARCHAR[])",
            "registry": {"people": "MAP(VARCHAR, VARCHAR)"}},
        "innings": [{
            "team": "VARCHAR",
            "target": {"overs": "DOUBLE", "runs": "INT"},
            "overs": [{"over": "INT", "deliveries": [{
                "batter": "VARCHAR", "bowler": "VARCHAR", "non_striker": "VARCHAR",
                "runs": {"batter": "INT", "extras": "INT", "total": "INT"},
                "extras": {"byes": "INT", "legbyes": "INT", "noballs": "INT",
                           "penalty": "INT", "wides": "INT"},
                "wickets": [{"kind": "VARCHAR", "player_out": "VARCHAR",
                             "fielders": [{"name": "VARCHAR"}]}]}]}]}]}') AS doc
    FROM well_typed_files
),
readable_files AS MATERIALIZED (
    SELECT
        file_id, file_name, received_at,
        doc.info.season AS season,
        coalesce(doc.info.event.match_number, doc.info.event.stage) AS match_number,
        doc.info AS info,
        doc.info.registry.people AS registry,
        doc.innings AS innings
    FROM parsed_files
    WHERE coalesce(list_bool_and([
        listed IS NOT DISTINCT FROM CAST(TRY_CAST(listed AS DATE) AS VARCHAR)
        FOR listed IN doc.info.dates
    ]), true)
),
file_innings AS (
    SELECT file_id, unnest(innings) AS played, generate_subscripts(innings, 1) AS innings_no
    FROM readable_files
),
file_overs AS (
    SELECT
        file_id, innings_no, played.team AS team_batting,
        unnest(played.overs) AS bowled, generate_subscripts(played.overs, 1) AS over_no
    FROM file_innings
),
file_balls AS (
    SELECT
        file_id, innings_no, over_no, team_batting, bowled.over AS "over",
        CAST(generate_subscripts(bowled.deliveries, 1) - 1 AS INT) AS number,
        unnest(bowled.deliveries) AS ball
    FROM file_overs
),
file_wickets AS (
    SELECT * EXCLUDE (ball), unnest(ball.wickets) AS wicket FROM file_balls WHERE innings_no <= 2
),
file_fielders AS (
    SELECT * EXCLUDE (wicket), unnest(wicket.fielders) AS fielder FROM file_wickets
),
file_names AS (
    SELECT
        file_id,
        unnest(['batter', 'bowler', 'non_striker']) AS role,
        unnest([ball.batter, ball.bowler, ball.non_striker]) AS name
    FROM file_balls
    WHERE innings_no <= 2
    UNION ALL SELECT file_id, 'player_out', wicket.player_out FROM file_wickets
    UNION ALL SELECT file_id, 'fielder', fielder.name FROM file_fielders
),
file_faults AS (
    SELECT file_id, 'unreadable' AS rule FROM json_files ANTI JOIN readable_files USING (file_id)
    UNION
    SELECT file_id, 'missing_field'
    FROM readable_files
    WHERE season IS NULL OR info.event IS NULL OR info.outcome IS NULL OR info.players IS NULL
       OR registry IS NULL OR innings IS NULL
    UNION
    SELECT file_id, 'missing_field'
    FROM file_innings
    WHERE innings_no <= 2 AND (played.team IS NULL OR played.overs IS NULL)
       OR innings_no = 2 AND (played.target.overs IS NULL OR played.target.runs IS NULL)
    UNION
    SELECT file_id, 'missing_field'
    FROM file_overs
    WHERE innings_no <= 2 AND (bowled.over IS NULL OR bowled.deliveries IS NULL)
    UNION
    SELECT file_id, 'missing_field'
    FROM file_balls
    WHERE innings_no <= 2
      AND (ball.runs.batter IS NULL OR ball.runs.extras IS NULL OR ball.runs.total IS NULL)
    UNION SELECT file_id, 'missing_field' FROM file_wickets WHERE wicket.kind IS NULL
    UNION SELECT file_id, 'missing_field' FROM file_names WHERE name IS NULL
    UNION
    SELECT file_id, 'unknown_name'
    FROM (SELECT DISTINCT file_id, name FROM file_names) JOIN readable_files USING (file_id)
    WHERE name IS NOT NULL AND registry IS NOT NULL AND registry[name] IS NULL
    UNION
    SELECT file_id, 'repeated_ball_key' FROM readable_files WHERE innings[1].team = innings[2].team
    UNION
    SELECT file_id, 'repeated_ball_key'
    FROM file_overs
    WHERE innings_no <= 2
    GROUP BY file_id, innings_no
    HAVING count(bowled.over) > count(DISTINCT bowled.over)
),
sound_files AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY season, match_number ORDER BY received_at DESC, file_id DESC
    ) AS age
    FROM readable_files ANTI JOIN file_faults USING (file_id)
),
current_files AS (SELECT * FROM sound_files WHERE age = 1),
sound_balls AS (
    SELECT
        file_id, file_name, age, innings_no, over_no, ball,
        season, match_number, team_batting, "over", number,
        registry[ball.batter] AS batter,
        registry[ball.bowler] AS bowler,
        registry[ball.non_striker] AS non_striker,
        ball.runs.extras AS extras,
        ball.runs.batter AS runs,
        ball.runs.total AS total_runs,
        CAST(coalesce(len(ball.wickets), 0) AS INT) AS wickets,
        season || ' ' || coalesce(match_number, 'None') AS match_id
    FROM file_balls JOIN sound_files USING (file_id)
    WHERE innings_no <= 2
),
built_match AS (
    SELECT
        file_id, season, match_number,
        info.city AS city,
        CAST(info.dates[1] AS DATE) AS start_date,
        coalesce(info.outcome.winner, info.outcome.result) AS winner,
        innings[1].team AS batting_first,
        innings[2].team AS chasing,
        info.outcome.eliminator AS eliminator,
        innings[2].target.overs AS target_overs,
        innings[2].target.runs AS target_runs
    FROM current_files
),
built_people AS (
    SELECT
        person.key AS name, person.value AS player_id, season, match_number,
        [sheet.key FOR sheet IN sheets IF list_contains(sheet.value, person.key)][-1] AS team
    FROM (
        SELECT
            season, match_number, map_entries(info.players) AS sheets,
            unnest(map_entries(registry)) AS person
        FROM current_files
    )
    WHERE person.value IS NOT NULL
),
built_roster AS (SELECT * FROM built_people WHERE team IS NOT NULL),
built_delivery AS (
    SELECT * EXCLUDE (file_id, file_name, age, innings_no, over_no, ball)
    FROM sound_balls
    WHERE age = 1
),
built_wickets AS (
    SELECT
        season, match_number, team_batting, "over", number,
        registry[wicket.player_out] AS player_out, wicket.kind AS type
    FROM file_wickets JOIN current_files USING (file_id)
),
built_extras AS (
    SELECT
        season, match_number, team_batting, "over", number,
        coalesce(ball.extras.byes, 0) AS byes,
        coalesce(ball.extras.legbyes, 0) AS legbyes,
        coalesce(ball.extras.noballs, 0) AS noballs,
        coalesce(ball.extras.penalty, 0) AS penalty,
        coalesce(ball.extras.wides, 0) AS wides
    FROM sound_balls
    WHERE age = 1 AND ball.extras IS NOT NULL
),
built_fielders AS (
    SELECT season, match_number, team_batting, "over", number, registry[fielder.name] AS id
    FROM file_fielders JOIN current_files USING (file_id)
),
built_balls AS (
    SELECT
        *,
        coalesce(ball.extras.wides, 0) AS wides,
        coalesce(ball.extras.noballs, 0) AS noballs,
        1 - CAST(wides > 0 AS INT) - CAST(noballs > 0 AS INT) AS counted,
        coalesce(len([1 FOR wicket IN ball.wickets IF wicket.kind <> 'run out']), 0) AS credited
    FROM sound_balls
    WHERE age = 1
),
built_figures AS (
    SELECT
        season, match_number, batter AS player_id, runs AS runs_scored, counted AS balls_faced,
        runs = 4 AS fours_scored, runs = 6 AS sixes_scored
    FROM built_balls
    UNION ALL BY NAME
    SELECT
        season, match_number, bowler AS player_id, runs + wides + noballs AS runs_conceded,
        wides, noballs, counted AS balls_delivered, credited AS wickets,
        runs = 4 AS fours_conceded, runs = 6 AS sixes_conceded
    FROM built_balls
    UNION ALL BY NAME
    SELECT DISTINCT season, match_number, player_out AS player_id, 1 AS "out" FROM built_wickets
    UNION ALL BY NAME
    SELECT season, match_number, player_id, row_number() OVER (
        PARTITION BY season, match_number, innings_no ORDER BY min((over_no, number, crease))
    ) AS position
    FROM (
        SELECT *, unnest([batter, non_striker]) AS player_id, unnest([1, 2]) AS crease
        FROM built_balls
    )
    GROUP BY season, match_number, innings_no, player_id
),
built_scorecards AS (
    SELECT
        r.*,
        CAST(coalesce(sum(runs_scored), 0) AS INT) AS runs_scored,
        CAST(coalesce(sum(runs_conceded), 0) AS INT) AS runs_conceded,
        CAST(coalesce(sum(wides), 0) AS INT) AS wides,
        CAST(coalesce(sum(noballs), 0) AS INT) AS noballs,
        CAST(count(*) FILTER (fours_scored) AS INT) AS fours_scored,
        CAST(count(*) FILTER (fours_conceded) AS INT) AS fours_conceded,
        CAST(count(*) FILTER (sixes_scored) AS INT) AS sixes_scored,
        CAST(count(*) FILTER (sixes_conceded) AS INT) AS sixes_conceded,
        CAST(coalesce(sum(balls_faced), 0) AS INT) AS balls_faced,
        CAST(coalesce(sum(balls_delivered), 0) AS INT) AS balls_delivered,
        CAST(coalesce(sum(wickets), 0) AS INT) AS wickets,
        coalesce(max("out"), 0) AS "out",
        CAST(min(position) AS INT) AS position
    FROM built_roster r
    LEFT JOIN built_figures f
      ON (f.season, f.match_number, f.player_id)
         IS NOT DISTINCT FROM (r.season, r.match_number, r.player_id)
    GROUP BY ALL
),
built_rows AS (
    SELECT 'match' AS table_name, season, match_number, file_id FROM built_match
    UNION ALL BY NAME
    SELECT 'player_match' AS table_name, season, match_number, runs_scored FROM built_scorecards
    UNION ALL BY NAME
    SELECT 'delivery' AS table_name, season, match_number, total_runs FROM built_delivery
    UNION ALL BY NAME SELECT 'wickets' AS table_name, season, match_number FROM built_wickets
    UNION ALL BY NAME SELECT 'extras' AS table_name, season, match_number FROM built_extras
    UNION ALL BY NAME
    SELECT 'fielder_wickets' AS table_name, season, match_number FROM built_fielders
),
built_contents AS (
    SELECT
        season, match_number,
        max(file_id) AS file_id,
        count(*) FILTER (table_name = 'player_match') AS players,
        count(*) FILTER (table_name = 'delivery') AS deliveries,
        count(*) FILTER (table_name = 'wickets') AS dismissals,
        count(*) FILTER (table_name = 'extras') AS extra_balls,
        count(*) FILTER (table_name = 'fielder_wickets') AS fielders,
        CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS total_runs,
        CAST(coalesce(sum(runs_scored), 0) AS BIGINT) AS runs_scored
    FROM built_rows
    GROUP BY season, match_number
)
