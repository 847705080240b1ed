"""SQL statements are atomic: accepted ones commit in full and rejected ones change nothing."""

import sqlite3

import pytest

from scorebox.plans.editing import run_sql_script
from tests.building import write_data_folder
from tests.comparing import collect_rows
from tests.storing import COLUMNS

DML_STATEMENTS = [
    "UPDATE scores SET name = match_number, match_number = name WHERE runs < :low",
    "UPDATE Scores AS s SET RUNS = (SELECT sum(n) FROM notes WHERE who = s.name) WHERE runs > 4",
    "DELETE FROM scores WHERE name NOT IN (SELECT who FROM notes)",
    "INSERT INTO scores (runs, name) SELECT n, who FROM notes WHERE who <> :hostile",
    "UPDATE scores SET season = :hostile WHERE runs = (SELECT max(runs) FROM scores)",
    "WITH rich AS (SELECT who FROM notes WHERE n > 7), best AS (SELECT * FROM rich)"
    " DELETE FROM scores WHERE name IN (SELECT who FROM best) AND runs < 12",
    "DELETE FROM scores WHERE NULL",
    "UPDATE notes SET n = n + 1",
    "DELETE FROM notes",
]
NOTES = [("e", 7), ("e", 8), (None, 1), ("c", 3)]


@pytest.mark.parametrize("balls", [0, 2])
def test_final_script_insert_fails_regardless_of_delivery_count(spark, tmp_path, balls):
    folder = write_data_folder(
        tmp_path, {"db_delivery": [{"number": n} for n in range(balls)]}
    )
    counts = run_sql_script(spark, folder).where("object_name = 'delivery'")
    assert collect_rows(counts.select("row_count")) == [(balls,)]
