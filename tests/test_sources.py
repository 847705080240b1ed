"""Tests for paginated directory listing and parallel reads of a single CSV file."""

import bisect
import csv
import gzip
import importlib.machinery
import io
import random
import sys

import pytest
from pyspark.sql import functions as F
from scorebox.sources.csv_files import read_csv
from tests.comparing import assert_same_rows, collect_rows

FIELDS = [
    "",
    "NA",
    "007",
    " a ",
    '5" nail',
    'O"Neill"',
    '""',
    '"a,b"',
    '"say ""hi"""',
    "\ufeffé🏏",
]
FIELDS += [
    '"two\nlines"',
    '"\r\n\n"',
    '"\nid,name,note\n"""",x,y\n"',
    "back\\",
    '",""\n"","',
]


def write_register_csv(tmp_path, text):
    path = tmp_path / "my people [1].csv"
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize(
    ("ending", "block_bytes"), [("\n", 61), ("\r\n", 97), ("\n", 1 << 20)]
)
def test_parallel_csv_read_matches_stdlib_reader(spark, tmp_path, ending, block_bytes):
    rng = random.Random(block_bytes)
    lines = [",".join(rng.choices(FIELDS, k=3)) for _ in range(90)]
    lines.insert(40, '1,"' + "a long note\n" * 25 + '",' + "x" * 250)
    text = ending.join(['"id","full\nname",note', *lines])
    header, *records = csv.reader(io.StringIO(text, newline=""))

    df = read_csv(
        spark, write_register_csv(tmp_path, f"\ufeff{text}"), block_bytes=block_bytes
    )

    rows = collect_rows(df.withColumn("task", F.spark_partition_id()))
    assert df.columns == header
    assert_same_rows(
        [row[:-1] for row in rows], [tuple(f or None for f in r) for r in records]
    )
    assert len({row[-1] for row in rows}) >= len(text) // block_bytes // 2


def test_explicit_schema_sets_column_names_and_types(spark, tmp_path):
    df = read_csv(
        spark, write_register_csv(tmp_path, "a,b\n007,007\n,\n"), "id STRING, caps INT"
    )
    assert df.dtypes == [("id", "string"), ("caps", "int")]
    assert_same_rows(df, [("007", 7), (None, None)])


@pytest.mark.parametrize(
    ("text", "complaint"),
    [('a,b\n1,"cut\noff', "inside quotes"), ("a,b\n1,2,3\n", "2 columns")],
)
def test_read_csv_rejects_malformed_input(spark, tmp_path, text, complaint):
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, write_register_csv(tmp_path, text), block_bytes=8).collect()


def test_read_csv_with_header_only_compressed_and_missing_files(spark, tmp_path):
    assert collect_rows(read_csv(spark, write_register_csv(tmp_path, "a,b"))) == []
    (tmp_path / "people.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n'))
    assert collect_rows(read_csv(spark, str(tmp_path / "people.csv.gz"))) == [
        ("1", "x\ny")
    ]
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"))
