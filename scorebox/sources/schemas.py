"""Explicit schemas for every input. Nothing is inferred, so numeric-looking ids stay strings."""

# The fields read from a match document. NOT NULL marks required fields. A target has a numeric
# `overs` and an integer `runs`, but may hold any value outside the second innings.
MATCH_DOCUMENT_SCHEMA = """
    info STRUCT<
        season STRING NOT NULL,
        event STRUCT<match_number STRING, stage STRING> NOT NULL,
        city STRING,
        dates ARRAY<DATE>,
        outcome STRUCT<winner STRING, result STRING, eliminator STRING> NOT NULL,
        players MAP<STRING, ARRAY<STRING>> NOT NULL,
        registry STRUCT<people MAP<STRING, STRING> NOT NULL> NOT NULL
    > NOT NULL,
    innings ARRAY<STRUCT<
        team STRING NOT NULL,
        target VARIANT,
        overs ARRAY<STRUCT<
            `over` INT NOT NULL,
            deliveries ARRAY<STRUCT<
                batter STRING NOT NULL,
                bowler STRING NOT NULL,
                non_striker STRING NOT NULL,
                runs STRUCT<batter INT NOT NULL, extras INT NOT NULL, total INT NOT NULL> NOT NULL,
                extras STRUCT<byes INT, legbyes INT, noballs INT, penalty INT, wides INT>,
                wickets ARRAY<STRUCT<
                    kind STRING NOT NULL,
                    player_out STRING NOT NULL,
                    fielders ARRAY<STRUCT<name STRING NOT NULL>>
                >>
            >> NOT NULL
        >> NOT NULL
    >> NOT NULL
"""

_MATCH_KEY = "season STRING, match_number STRING"
_BALL_KEY = f"{_MATCH_KEY}, team_batting STRING, `over` INT, number INT"
_BALL_PLAYERS_SCHEMA = "batter STRING, bowler STRING, non_striker STRING"
_BALL_VALUES_SCHEMA = (
    f"{_BALL_PLAYERS_SCHEMA}, extras INT, runs INT, total_runs INT, wickets INT"
)
_REGISTER_SCHEMA = "identifier STRING, name STRING, external_key STRING, notes STRING"

# The tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "match_files": "file_id BIGINT, file_name STRING, received_at TIMESTAMP, body STRING",
    "people": _REGISTER_SCHEMA,
    "people_changes": f"""
        change_id BIGINT, changed_at TIMESTAMP, {_REGISTER_SCHEMA}, deleted BOOLEAN,
        merged_into STRING
    """,
    "db_match": f"""
        {_MATCH_KEY}, city STRING, start_date DATE, winner STRING, batting_first STRING,
        chasing STRING, eliminator STRING, target_overs DOUBLE, target_runs INT
    """,
    "db_roster": f"name STRING, player_id STRING, {_MATCH_KEY}, team STRING",
    "db_delivery": f"{_BALL_KEY}, {_BALL_VALUES_SCHEMA}, match_id STRING",
    "db_wickets": f"{_BALL_KEY}, player_out STRING, type STRING",
    "db_extras": f"{_BALL_KEY}, byes INT, legbyes INT, noballs INT, penalty INT, wides INT",
    "db_fielders": f"{_BALL_KEY}, id STRING",
    "delivery_fixes": f"""
        fix_id BIGINT, fixed_at TIMESTAMP, {_BALL_KEY}, deleted BOOLEAN, {_BALL_VALUES_SCHEMA}
    """,
    "ball_feed": f"""
        event_id BIGINT, bowled_at TIMESTAMP, sent_at TIMESTAMP, {_MATCH_KEY}, innings INT,
        team_batting STRING, `over` INT, number INT, {_BALL_PLAYERS_SCHEMA},
        runs STRUCT<batter INT, extras INT, total INT>,
        extras STRUCT<byes INT, legbyes INT, noballs INT, penalty INT, wides INT>,
        wickets ARRAY<STRUCT<kind STRING, player_out STRING, fielders ARRAY<STRING>>>
    """,
}
