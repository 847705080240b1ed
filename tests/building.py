"""Builders for small test inputs. All teams, people and matches are fictional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorebox.sources.schemas import TABLE_SCHEMAS

GOLDEN_FOLDER = Path(__file__).with_name("golden") / "matches"
EPOCH = datetime(2026, 4, 1, 12, tzinfo=UTC)

_BALL_KEY = {
    "season": "2020",
    "match_number": "1",
    "team_batting": "Reds",
    "over": 0,
    "number": 0,
}
_PLAYERS = {"batter": "a", "bowler": "p", "non_striker": "b"}
_DOT_BALL = {
    **_BALL_KEY,
    **_PLAYERS,
    "extras": 0,
    "runs": 0,
    "total_runs": 0,
    "wickets": 0,
}
_DEFAULTS = {
    "db_match": {"season": "2020", "match_number": "1"},
    "db_roster": {"season": "2020", "match_number": "1", "team": "Reds"},
    "db_delivery": {**_DOT_BALL, "match_id": "2020 1"},
    "db_wickets": {**_BALL_KEY, "player_out": "a", "type": "bowled"},
    "db_extras": {
        **_BALL_KEY,
        "byes": 0,
        "legbyes": 0,
        "noballs": 0,
        "penalty": 0,
        "wides": 0,
    },
    "db_fielders": _BALL_KEY,
    "delivery_fixes": {**_DOT_BALL, "fixed_at": EPOCH, "deleted": False},
    "people_changes": {"changed_at": EPOCH, "deleted": False},
    "ball_feed": {
        **_BALL_KEY,
        **_PLAYERS,
        "innings": 0,
        "bowled_at": EPOCH,
        "sent_at": EPOCH,
    },
}


def timestamp_at(seconds):
    return EPOCH + timedelta(seconds=seconds)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts, filling omitted columns with a default or null."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    return pa.Table.from_pylist(
        [{**_DEFAULTS.get(name, {}), **row} for row in rows], schema
    )


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def frame(spark, rows, columns):
    """Create a DataFrame from tuples via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_data_folder(folder, tables):
    """Write every table to the folder as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_golden_document(name="m1"):
    return json.loads((GOLDEN_FOLDER / f"{name}.json").read_text())


def make_match_file_rows(bodies, first_id=1):
    """Build one match file row per body, in arrival order. Dicts are serialized as JSON."""
    return [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.json",
            "received_at": timestamp_at(file_id),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for file_id, body in enumerate(bodies, first_id)
    ]


def files(spark, *bodies, first_id=1):
    return table(spark, "match_files", make_match_file_rows(bodies, first_id))


ABSENT = object()


def edit_document(document, **overrides):
    """Return a copy of a document with values set or removed; ``info__city`` is ``info.city``."""
    document_copy = json.loads(json.dumps(document))
    for path, value in overrides.items():
        *parent_keys, leaf_key = [
            int(key) if key.isdigit() else key for key in path.split("__")
        ]
        container = document_copy
        for key in parent_keys:
            container = container[key]
        if value is ABSENT:
            del container[leaf_key]
        else:
            container[leaf_key] = value
    return document_copy
