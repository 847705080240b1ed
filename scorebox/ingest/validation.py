"""Validate and deduplicate match files, and quarantine rejected files with their reasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.ingest.documents import FILE_COLUMNS, is_valid, parse_documents
from scorebox.keys import MATCH_KEY
from scorebox.operators.relational import null_safe_join, get_latest_records, union_all
from scorebox.sources import filesystem
from scorebox.sources.scratch import own_folder, materialize
from scorebox.sources.season_folders import season_partition_expr, from_folder

# When a match has several valid files, the one that sorts last by these columns is current.
FILE_VERSION = ("received_at", "file_id")
DUPLICATE_MATCH = "duplicate_match"
_VALIDATION_COLUMNS = ("readable", "faults", "body")
_COMPLETION_MARKER = "_complete"


class InvalidMatchFiles(ValueError):
    """Raised when a strict load finds rejected files.

    ``rejected`` lists the files with their violations, and ``faulty_files`` is their count.
    """

    def __init__(self, rejected: DataFrame, rejected_count: int, example: str) -> None:
        super().__init__(f"{rejected_count} match file(s) cannot be loaded; {example}")
        self.rejected = rejected
        self.faulty_files = rejected_count


def get_latest_matches(documents: DataFrame) -> DataFrame:
    """Return the latest valid document for each match, for jobs that read the documents once."""
    return get_latest_records(
        documents.where(is_valid()), MATCH_KEY, FILE_VERSION
    ).drop(*_VALIDATION_COLUMNS)


@dataclass(frozen=True)
class StagedFiles:
    """Parsed files staged in a scratch table, so downstream steps read only what they need.

    Matches are deduplicated using only their key columns, so full documents are never shuffled.
    """

    _sound: DataFrame
    _faulty: DataFrame
    _superseded: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> StagedFiles:
        """Materialize parsed documents. Only file, match, faults and body columns are required."""
        staged_df = materialize(_with_validity_and_row_id(documents))
        return cls._compared(staged_df.where("sound"), staged_df.where("NOT sound"))

    @classmethod
    def by_season(cls, documents: DataFrame, folder: str) -> StagedFiles:
        """Stage documents like :meth:`of`, but in a new folder partitioned by season.

        If the folder is already complete (see :meth:`is_at`), its contents are reused instead.
        """
        spark = documents.sparkSession
        partition_col = F.when(F.col("sound"), F.expr(season_partition_expr("season")))
        flagged_df = _with_validity_and_row_id(documents).withColumn(
            "part", partition_col
        )
        if not cls.is_at(spark, folder):
            with own_folder(spark, folder):
                flagged_df.write.partitionBy("part").parquet(folder)
                filesystem.create_text(spark, f"{folder}/{_COMPLETION_MARKER}", "")
        staged_df = spark.read.schema(flagged_df.schema).parquet(folder)
        valid_df = staged_df.where("part IS NOT NULL").withColumn(
            "season", F.expr(from_folder("part"))
        )
        return cls._compared(valid_df.drop("part"), staged_df.where("part IS NULL"))

    @staticmethod
    def is_at(spark: SparkSession, folder: str) -> bool:
        """Return whether :meth:`by_season` has finished writing the folder."""
        return filesystem.exists(spark, f"{folder}/{_COMPLETION_MARKER}")

    @classmethod
    def _compared(cls, valid_df: DataFrame, invalid_df: DataFrame) -> StagedFiles:
        versions_df = valid_df.select("row", *FILE_COLUMNS, *MATCH_KEY)
        latest_df = get_latest_records(
            versions_df, MATCH_KEY, (*FILE_VERSION, "row")
        ).select(*MATCH_KEY, F.struct("row", "file_id", "file_name").alias("current"))
        superseded_df = null_safe_join(versions_df, latest_df, MATCH_KEY).where(
            "row <> current.row"
        )
        return cls(valid_df, invalid_df, materialize(superseded_df))

    def current(self) -> DataFrame:
        """Return the most recently received valid document for each match."""
        latest_df = self._sound.join(self._superseded, "row", "left_anti")
        return latest_df.drop("row", "sound", *_VALIDATION_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return one row per rejected file, with its ``faults`` and, if it is invalid, its body.

        A valid file superseded by a later one violates the ``duplicate_match`` rule.
        """
        detail = F.format_string(
            "replaced by %s (file %d)", "current.file_name", "current.file_id"
        )
        violation = F.struct(
            F.lit(DUPLICATE_MATCH).alias("rule"), detail.alias("detail")
        )
        invalid_df = self._faulty.select(*FILE_COLUMNS, *MATCH_KEY, "faults", "body")
        superseded_df = self._superseded.select(
            *FILE_COLUMNS, *MATCH_KEY, F.array(violation).alias("faults")
        )
        return union_all([invalid_df, superseded_df])

    def set_aside(self, quarantine_path: str) -> None:
        """Append rejected files to the Parquet quarantine folder, skipping any already there."""
        rejected_df = self.rejected()
        spark = rejected_df.sparkSession
        if filesystem.exists(spark, quarantine_path):
            existing_df = spark.read.schema(rejected_df.schema).parquet(quarantine_path)
            rejected_df = rejected_df.join(existing_df, list(FILE_COLUMNS), "left_anti")
        rejected_df.hint("rebalance").write.mode("append").parquet(quarantine_path)


def _with_validity_and_row_id(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {"sound": is_valid(), "row": F.monotonically_increasing_id()}
    )


def find_violations(files: DataFrame) -> DataFrame:
    """Return one row per match file and violated rule, with a detail locating the violation."""
    staged = StagedFiles.of(
        parse_documents(files).select(*FILE_COLUMNS, *MATCH_KEY, "faults", "body")
    )
    violations_df = staged.rejected().select("*", F.inline("faults"))
    return violations_df.select("file_id", "rule", "file_name", *MATCH_KEY, "detail")


def load_matches(
    files: DataFrame, quarantine_path: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse and validate the files once, and return the current document of every match.

    The result is materialized, so bad input surfaces here, before a caller writes anything.

    Args:
        files: Rows of (file_id, file_name, received_at, body).
        quarantine_path: A Parquet folder to append the rejected files to, each only once.
        strict: Raise :class:`InvalidMatchFiles` if any file is rejected, even as a duplicate.
    """
    staged = StagedFiles.of(parse_documents(files))
    if quarantine_path:
        staged.set_aside(quarantine_path)
    if strict:
        _raise_if_rejected(staged.rejected())
    return staged.current()


def _raise_if_rejected(rejected: DataFrame) -> None:
    violation = F.get("faults", 0)
    message = F.format_string(
        "%s breaks %s: %s", "file_name", violation["rule"], violation["detail"]
    )
    count, example = rejected.agg(F.count("*"), F.min(message)).first()
    if count:
        raise InvalidMatchFiles(rejected, count, example)
