"""Read the Parquet tables in a data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from scorebox.sources.schemas import TABLE_SCHEMAS

# Maps each database table name to the name of its snapshot in the data directory.
SNAPSHOT_NAMES = {
    "match": "db_match",
    "player": "people",
    "player_match": "db_roster",
    "delivery": "db_delivery",
    "wickets": "db_wickets",
    "extras": "db_extras",
    "fielder_wickets": "db_fielders",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        posixpath.join(data_dir, f"{name}.parquet")
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_snapshot(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read snapshot tables from the data directory by their database table names."""
    return {name: read_table(spark, data_dir, SNAPSHOT_NAMES[name]) for name in names}
