"""Input loading and database setup shared by several jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest.dataset import Archive
from scorebox.ingest.documents import parse_documents
from scorebox.ingest.validation import get_latest_matches
from scorebox.sources.scratch import new_scratch_path
from scorebox.sources.tables import read_table, read_tables
from scorebox.warehouse.database import Database
from scorebox.warehouse.definitions import make_unique_name


def get_archive(spark: SparkSession, data_dir: str) -> Archive:
    """Return an archive of the match files and people register in ``data_dir``."""
    return Archive(*read_tables(spark, data_dir, "match_files", "people"))


def read_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document per match, unmaterialized, for jobs that read it only once."""
    return get_latest_matches(
        parse_documents(read_table(spark, data_dir, "match_files"))
    )


def create_database(
    spark: SparkSession,
    tables: Mapping[str, DataFrame] | None = None,
    expected_rows: int = 0,
) -> Database:
    """Create a database with the given tables in a new scratch directory."""
    database = Database.open(
        spark, new_scratch_path(spark, "database"), expected_rows=expected_rows
    )
    database.replace_all(tables or {})
    return database


def reopen_database(spark: SparkSession, location: str) -> Database:
    """Reopen a database using only its storage location.

    Sessions in one application share a catalog, so a unique name avoids reusing its metadata.
    """
    return Database.open(spark, location, name=make_unique_name("reopened"))
