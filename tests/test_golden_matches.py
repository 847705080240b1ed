"""Check four synthetic matches that cover every scoring rule against hand-computed golden tables."""

import csv
import shutil

import pytest
from pyspark.errors import AnalysisException

from scorebox import Archive, Dataset, InvalidMatchFiles
from scorebox.ingest.dataset import CSV_NAMES
from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.ingest.manifest import load_with_manifest
from scorebox.scoring.scorecards import build_scorecards_from_tables
from tests.building import GOLDEN_FOLDER, table
from tests.comparing import assert_same_rows, collect_rows


def read_csv_rows(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        header, *rows = csv.reader(csv_file)
    return header, [tuple(row) for row in rows]


def load_golden_table(name):
    if name == "player":
        return read_csv_rows(GOLDEN_FOLDER / "people.csv")
    return read_csv_rows(GOLDEN_FOLDER.with_name("tables") / f"{name}.csv")


def collect_as_strings(df):
    return [
        tuple("" if value is None else str(value) for value in row)
        for row in collect_rows(df)
    ]


@pytest.fixture(scope="module")
def archive(spark):
    return Archive.from_folder(spark, str(GOLDEN_FOLDER))


@pytest.fixture(scope="module")
def dataset(archive):
    return Dataset.build(archive, strict=True)


@pytest.fixture
def folder(tmp_path):
    return shutil.copytree(GOLDEN_FOLDER, tmp_path / "matches")


@pytest.mark.parametrize("name", CSV_NAMES)
def test_table_has_expected_columns_and_rows(dataset, name):
    header, rows = load_golden_table(name)
    assert dataset.tables()[name].columns == header
    assert_same_rows(collect_as_strings(dataset.tables()[name]), rows)


def test_scorecards_from_tables_match_scorecards_from_documents(dataset):
    tables = (dataset.player_match, dataset.delivery, dataset.extras, dataset.wickets)
    assert_same_rows(build_scorecards_from_tables(*tables), dataset.player_match)


def test_index_numbers_every_table_in_load_order(archive):
    indexed = Dataset.build(archive, index=True)
    for name in MATCH_TABLES:
        header, rows = load_golden_table(name)
        expected = [(str(index), *row) for index, row in enumerate(rows)]
        assert indexed.tables()[name].columns == ["index", *header]
        assert_same_rows(collect_as_strings(indexed.tables()[name]), expected)
    assert sorted(index for index, *_ in collect_rows(indexed.player)) == list(
        range(12)
    )


def test_export_writes_plain_csv_and_overwrites_previous_export(dataset, tmp_path):
    (tmp_path / "wicket").mkdir()
    (tmp_path / "wicket" / "part-earlier.csv").write_text("season\n1999\n")
    dataset.to_csv(str(tmp_path))
    for name, csv_name in CSV_NAMES.items():
        header, rows = load_golden_table(name)
        parts = [read_csv_rows(part) for part in (tmp_path / csv_name).glob("*.csv")]
        assert all(part_header == header for part_header, _ in parts)
        assert_same_rows([row for _, part_rows in parts for row in part_rows], rows)


def test_export_rejects_folder_containing_unrelated_files(dataset, tmp_path):
    (tmp_path / "match").mkdir()
    (tmp_path / "match" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        dataset.to_csv(str(tmp_path))
    assert (tmp_path / "match" / "notes.txt").read_text() == "mine"


def test_register_schema_sets_column_types(spark):
    schema = "identifier STRING, name STRING, external_key INT"
    people_df = Archive.from_folder(spark, str(GOLDEN_FOLDER), schema).people
    assert ("1e000002", 'Exp, "Quoted"', 302) in collect_rows(people_df)


def test_missing_register_raises(spark, tmp_path):
    shutil.copy(GOLDEN_FOLDER / "m1.json", tmp_path)
    with pytest.raises(AnalysisException, match="people.csv"):
        Archive.from_folder(spark, str(tmp_path))


def test_invalid_files_are_quarantined_without_affecting_output(
    spark, dataset, folder, tmp_path
):
    # Deliberately corrupted files.
    (folder / "cut 100%+.json").write_text('{"info": {')
    (folder / "empty.json").write_text("")
    (folder / "latin1.json").write_bytes(b'{"info": "\xe9"}')
    (folder / "notes.txt").write_text("not a match file")
    (folder / "older").mkdir()
    (folder / "older" / "nested.json").write_text("not read")
    quarantine_path = str(tmp_path / "quarantine")

    actual = Dataset.build(Archive.from_folder(spark, str(folder)), quarantine_path)

    assert_same_rows(actual.player_match, dataset.player_match)
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("file_name", "faults.rule", "body"),
        [
            ("cut 100%+.json", ["unreadable"], '{"info": {'),
            ("empty.json", ["unreadable"], None),
            ("latin1.json", ["unreadable"], None),
        ],
    )


def test_manifest_records_every_file_regardless_of_name(
    spark, dataset, folder, tmp_path
):
    (folder / "m1.json").rename(folder / "_late.json")
    (folder / "m2.json").rename(folder / ".cup [A], 5%20 #.json")
    shutil.copy(folder / "m3.json", folder / "reissued.json")
    (folder / "empty.json").write_text("")
    (folder / "notes.txt").write_text("mine")

    actual, manifest_df = load_with_manifest(
        spark, str(folder), str(tmp_path / "quarantine")
    )

    assert_same_rows(actual.player_match, dataset.player_match)
    manifest_rows = manifest_df.collect()
    assert all(
        row.size_bytes == (folder / row.stored_name).stat().st_size
        for row in manifest_rows
    )
    assert sum(row.deliveries for row in manifest_rows) == 17
    assert {row.stored_name: row.status for row in manifest_rows} == {
        "_late.json": "loaded",
        ".cup [A], 5%20 #.json": "loaded",
        "m3.json": "superseded",
        "reissued.json": "loaded",
        "m4.json": "loaded",
        "empty.json": "rejected",
        "notes.txt": "ignored",
    }


def test_strict_build_rejects_duplicate_match_file(spark, folder):
    shutil.copy(folder / "m1.json", folder / "m1 again.json")
    with pytest.raises(InvalidMatchFiles, match=r"m1\.json breaks duplicate_match"):
        Dataset.build(Archive.from_folder(spark, str(folder)), strict=True)
