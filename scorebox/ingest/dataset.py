"""Build the seven tables from an archive of match files and the people register."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebox.ingest import flatten
from scorebox.ingest.flatten import SOURCE_COLUMNS
from scorebox.ingest.validation import load_matches
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.parallel import for_each_concurrently
from scorebox.scoring.scorecards import ROSTER_COLUMNS, build_scorecards
from scorebox.sources.csv_files import read_csv, write_csv
from scorebox.sources.match_folder import read_match_folder

REGISTER_FILE = "people.csv"
LOAD_ORDER = (*SOURCE_COLUMNS, "place")

# Maps each table name to its CSV export name.
CSV_NAMES = {
    "match": "match",
    "player": "player",
    "player_match": "player_match",
    "delivery": "delivery",
    "wickets": "wicket",
    "extras": "extra",
    "fielder_wickets": "fielder_wicket",
}


@dataclass(frozen=True)
class Archive:
    """Raw input: (file_id, file_name, received_at, body) rows and the people register."""

    files: DataFrame
    people: DataFrame

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        register_schema: StructType | str | None = None,
    ) -> Archive:
        """Read a flat folder containing ``*.json`` match files and ``people.csv``."""
        people = read_csv(spark, posixpath.join(folder, REGISTER_FILE), register_schema)
        return cls(read_match_folder(spark, folder), people)


@dataclass(frozen=True)
class Dataset:
    """The seven tables, as lazy DataFrames over documents that were parsed and validated once."""

    match: DataFrame
    player: DataFrame
    player_match: DataFrame
    delivery: DataFrame
    wickets: DataFrame
    extras: DataFrame
    fielder_wickets: DataFrame

    @classmethod
    def build(
        cls,
        archive: Archive,
        quarantine_path: str | None = None,
        strict: bool = False,
        index: bool = False,
    ) -> Dataset:
        """Build the tables from the current file of every match.

        Args:
            archive: The match files and the people register.
            quarantine_path: Parquet folder to append rejected files and their violations to.
            strict: Fail the entire load if any file is rejected.
            index: Prepend an ``index`` column with the dense 0-based load order to each table.
                The register has no load order, so its rows are numbered in sorted order.
        """
        return cls.of(
            load_matches(archive.files, quarantine_path, strict), archive.people, index
        )

    @classmethod
    def of(cls, matches: DataFrame, people: DataFrame, index: bool = False) -> Dataset:
        """Build the tables from valid documents (one per match) and the people register."""
        return cls(
            player=_with_row_numbers(people) if index else people,
            **build_match_tables(matches, index),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return dict(vars(self))

    def to_csv(self, folder: str) -> None:
        """Write each table as CSV part files under its export name, overwriting existing output."""
        tables = self.tables()
        for_each_concurrently(
            self.match.sparkSession,
            tables,
            lambda name: write_csv(
                tables[name], posixpath.join(folder, CSV_NAMES[name])
            ),
        )


def match_scorecards(matches: DataFrame) -> DataFrame:
    """Build roster rows from the documents, each with the player's 13 statistics for that match."""
    return build_scorecards(flatten.extract_roster(matches), flatten.balls(matches))


_ROW_BUILDERS = {
    "match": flatten.summaries,
    "player_match": match_scorecards,
    "delivery": flatten.balls,
    "wickets": flatten.dismissals,
    "extras": flatten.extras,
    "fielder_wickets": flatten.fielders,
}


def build_rows_with_position(matches: DataFrame, table: str) -> DataFrame:
    """Build a table's rows with additional columns, including those in ``LOAD_ORDER``."""
    return _ROW_BUILDERS[table](matches)


def match_table(matches: DataFrame, table: str, index: bool = False) -> DataFrame:
    """Build one of the six tables derived from match documents, optionally indexed by load order."""
    df = build_rows_with_position(matches, table)
    if index:
        return _with_load_order(df).select("index", *flatten.COLUMNS[table])
    return flatten.select_table_columns(df, table)


def build_match_tables(matches: DataFrame, index: bool = False) -> dict[str, DataFrame]:
    """Build all six tables derived from match documents, keyed by name."""
    return {table: match_table(matches, table, index) for table in flatten.MATCH_TABLES}


def build_roster_table(matches: DataFrame) -> DataFrame:
    """Build the player_match table without its statistics columns."""
    return flatten.extract_roster(matches).select(*ROSTER_COLUMNS)


def _with_load_order(df: DataFrame) -> DataFrame:
    """Number rows by file and position in the file. Only per-file counts are sorted globally."""
    file_counts = df.groupBy(*SOURCE_COLUMNS).count()
    offsets = (
        OrderedGroups.of(file_counts, keys=(), order=SOURCE_COLUMNS)
        .with_running_totals(through=F.col("count"))
        .rows.select(
            *SOURCE_COLUMNS, (F.col("through") - F.col("count")).alias("rows_before")
        )
    )
    file_row_number = F.row_number().over(
        Window.partitionBy(*SOURCE_COLUMNS).orderBy("place")
    )
    return df.join(offsets, list(SOURCE_COLUMNS)).withColumn(
        "index", F.col("rows_before") + file_row_number - 1
    )


def _with_row_numbers(people: DataFrame) -> DataFrame:
    """Number the register's rows in sorted order; duplicate rows get consecutive numbers."""
    row_counts = people.select(F.struct("*").alias("line")).groupBy("line").count()
    running_counts = OrderedGroups.of(row_counts, (), ["line"]).with_running_totals(
        through=F.col("count")
    )
    indices = F.sequence(F.col("through") - F.col("count"), F.col("through") - 1)
    return running_counts.rows.select(F.explode(indices).alias("index"), "line.*")
