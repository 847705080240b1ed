"""Jobs that use a database's version history, each starting from the data directory's snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebox.functions.cricket import NO_RESULT
from scorebox.operators.key_sets import deduplicate_rows
from scorebox.operators.relational import union_all
from scorebox.plans import _inputs
from scorebox.sources.tables import read_snapshot, read_table
from scorebox.warehouse import inventory, maintenance
from scorebox.warehouse.database import Database
from scorebox.warehouse.summaries import create_summary, refresh_summaries

_BATTING_SUMS = {"runs": "runs", "fours": "runs = 4", "sixes": "runs = 6"}


def _create_delivery_database(spark: SparkSession, data_dir: str) -> Database:
    delivery_df = deduplicate_rows(read_table(spark, data_dir, "db_delivery"))
    return _inputs.create_database(spark, {"delivery": delivery_df})


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery rows added and removed by merging corrections and repairing totals.

    Only net changes are reported, so no-op corrections and those the repair reverts are omitted.
    """
    database = _create_delivery_database(spark, data_dir)
    initial_version = database.version()
    maintenance.merge_fixes(database, read_table(spark, data_dir, "delivery_fixes"))
    maintenance.repair_totals(database)
    return _inputs.reopen_database(spark, database.location).changes(
        "delivery", since=initial_version
    )


def undo_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an accidental DELETE while keeping a later edit, and count rows after each step.

    Step 0 is the initial load, 1 deletes balls with no runs, 2 deletes matches with no result, and 3
    restores the balls. Return one row per non-empty combination of step, table and season.
    """
    database = _inputs.create_database(
        spark, read_snapshot(spark, data_dir, "match", "delivery")
    )
    initial_version = database.version()
    versions = [initial_version]
    database.sql("DELETE FROM delivery WHERE total_runs = 0")
    versions.append(database.version())
    database.sql("DELETE FROM match WHERE winner = :outcome", {"outcome": NO_RESULT})
    versions.append(database.version())
    database.restore(initial_version, "delivery")
    versions.append(database.version())
    reopened_db = _inputs.reopen_database(spark, database.location)
    return union_all(
        inventory.count_rows_by_season(
            reopened_db.as_of(version).tables("match", "delivery")
        ).select(F.lit(step).alias("step"), "*")
        for step, version in enumerate(versions)
    )


def refresh_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh batters' stored season totals from the files changed by corrections."""
    database = _create_delivery_database(spark, data_dir)
    create_summary(
        database, "batting_totals", "delivery", ["season", "batter"], _BATTING_SUMS
    )
    maintenance.merge_fixes(database, read_table(spark, data_dir, "delivery_fixes"))
    reopened_db = _inputs.reopen_database(spark, database.location)
    refresh_summaries(reopened_db)
    return reopened_db.table("batting_totals")
