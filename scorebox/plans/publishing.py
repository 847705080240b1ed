"""Jobs that create, refresh, upsert into and reopen a stored database."""

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.ingest.dataset import Archive
from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.ingest.validation import InvalidMatchFiles
from scorebox.keys import MATCH_KEY
from scorebox.operators.key_sets import deduplicate_rows
from scorebox.operators.relational import null_safe_join, union_all
from scorebox.plans import _inputs
from scorebox.sources.scratch import checkpoint_rows, new_scratch_path
from scorebox.sources.tables import SNAPSHOT_NAMES, read_snapshot, read_table
from scorebox.warehouse import inventory, publishing
from scorebox.warehouse.database import Database
from scorebox.warehouse.seasonal import PUBLISHED_SEASONS, SeasonalPublication
from scorebox.warehouse.stored_table import StoredTable

_ATTEMPT_SUMMARY_SQL = """
    SELECT :number AS attempt, :faulty = 0 AS published, BIGINT(:faulty) AS faulty_files,
           (SELECT count(*) FROM match) AS match_rows,
           (SELECT count(*) FROM delivery) AS delivery_rows
"""


class _SimulatedOutageError(OSError):
    """Storage failure injected to test recovery."""


class _FailingDatabase(Database):
    """Simulates a storage outage after a failing season is written to half of the match tables."""

    failing_seasons: Sequence[str] = ()

    def replace_seasons(
        self, name: str, seasons: Sequence[str], staged_table: StoredTable | None
    ) -> None:
        if name in MATCH_TABLES[3:] and set(seasons) & set(self.failing_seasons):
            raise _SimulatedOutageError(f"Cannot write {name}.")
        super().replace_seasons(name, seasons, staged_table)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a database holding a stale match table and a user's copy of it, then return row counts."""
    old_matches_df = read_table(spark, data_dir, "db_match")
    database = _inputs.create_database(
        spark, {"match": old_matches_df, "my_matches": old_matches_df}
    )
    publishing.publish(_inputs.get_archive(spark, data_dir), database)
    return inventory.count_rows_by_season(database.tables())


def strict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt an all-or-nothing refresh, then retry without the rejected files.

    Return one row per attempt with the match and delivery row counts immediately after it.
    """
    database = _inputs.create_database(
        spark, read_snapshot(spark, data_dir, "match", "delivery")
    )
    archive = _inputs.get_archive(spark, data_dir)
    attempt_summaries = []
    for attempt in (1, 2):
        invalid_file_count = 0
        try:
            publishing.publish(archive, database, strict=True)
        except InvalidMatchFiles as exc:
            invalid_file_count = exc.faulty_files
            valid_files_df = archive.files.join(exc.rejected, "file_id", "left_anti")
            archive = Archive(valid_files_df, archive.people)
        summary_df = database.sql(
            _ATTEMPT_SUMMARY_SQL, {"number": attempt, "faulty": invalid_file_count}
        )
        attempt_summaries.append(checkpoint_rows(summary_df))
    return union_all(attempt_summaries)


def resume_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by failing a season-by-season publish halfway and resuming it in a second run.

    Return one row per season with the run that completed it and its stored row counts.
    """
    archive = _inputs.get_archive(spark, data_dir)
    database = _FailingDatabase.open(spark, new_scratch_path(spark, "database"))
    first_run = SeasonalPublication(archive, database)
    seasons = first_run.pending()
    database.failing_seasons = seasons[len(seasons) // 2 :]
    with suppress(_SimulatedOutageError):
        first_run.publish()

    reopened_db = Database.open(spark, database.location)
    SeasonalPublication(archive, reopened_db).publish()
    publish_runs_df = reopened_db.table(PUBLISHED_SEASONS).select(
        "season", F.col("run").alias("finished_in_run")
    )
    summary_df = inventory.summarize_match_tables(
        reopened_db.tables(*MATCH_TABLES), ["season"]
    )
    return publish_runs_df.join(summary_df.drop("total_runs", "runs_scored"), "season")


def open_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot, reopen it using only its location, and profile every column."""
    writer_session = spark.newSession()
    database = _inputs.create_database(
        writer_session, read_snapshot(writer_session, data_dir, *SNAPSHOT_NAMES)
    )
    reopened_db = _inputs.reopen_database(spark, database.location)
    return inventory.profile_columns(
        reopened_db.tables(), null_count=lambda column: F.count_if(column.isNull())
    )


def upsert_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the match files into the snapshot's tables and report the action taken for each match."""
    snapshot = read_snapshot(spark, data_dir, *MATCH_TABLES)
    deduplicated_tables = {name: deduplicate_rows(df) for name, df in snapshot.items()}
    database = _inputs.create_database(spark, deduplicated_tables)
    actions_df = publishing.upsert_files(
        database, read_table(spark, data_dir, "match_files")
    )
    summary_df = inventory.summarize_match_tables(
        database.tables(*MATCH_TABLES), MATCH_KEY
    ).drop("match_count")
    return null_safe_join(summary_df, actions_df, MATCH_KEY, "left").select(
        *MATCH_KEY,
        F.coalesce("action", F.lit("kept")).alias("action"),
        *summary_df.drop(*MATCH_KEY).columns,
    )
