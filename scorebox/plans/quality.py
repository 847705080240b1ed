"""Data quality jobs for the stored tables and the register."""

from pyspark.sql import DataFrame, SparkSession

from scorebox.ingest.flatten import MATCH_TABLES
from scorebox.sources.tables import SNAPSHOT_NAMES, read_snapshot, read_tables
from scorebox.warehouse import audit, register


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, orphaned rows and unrostered players per table and match."""
    violations_df = audit.count_key_violations(
        read_snapshot(spark, data_dir, *MATCH_TABLES)
    )
    return violations_df.replace(SNAPSHOT_NAMES, subset=["table_name"])


def reconcile_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balls whose recorded totals do not match their components, extras or dismissals."""
    tables = read_tables(spark, data_dir, "db_delivery", "db_extras", "db_wickets")
    return audit.find_unreconciled_balls(*tables)


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rosters with the register to find unregistered and unused ids, aliases and shared names."""
    return register.compute_register_coverage(
        *read_tables(spark, data_dir, "people", "db_roster")
    )


def resolve_merged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged ids to their canonical id and count the balls still referencing each old id."""
    return register.summarize_merged_ids(
        *read_tables(spark, data_dir, "people_changes", "db_delivery")
    )
