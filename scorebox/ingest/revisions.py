"""Compare a revised match document with its previous version."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.ingest import flatten
from scorebox.ingest.documents import is_valid, parse_documents
from scorebox.ingest.validation import FILE_VERSION
from scorebox.keys import BALL_KEY, MATCH_KEY
from scorebox.scoring.balls import BALL_VALUES


def find_changed_balls(files: DataFrame) -> DataFrame:
    """Return the balls added, removed or changed between each match's two latest valid files.

    Balls are compared by value after names are resolved, so JSON formatting and escapes are
    ignored. The job needs a single shuffle, of at most two documents per match and input partition.
    """
    version_window = Window.partitionBy(*MATCH_KEY).orderBy(*map(F.desc, FILE_VERSION))
    match_window = Window.partitionBy(*MATCH_KEY)
    latest_two_df = (
        parse_documents(files)
        .where(is_valid())
        .withColumn("age", F.row_number().over(version_window))
        .where(F.col("age") <= 2)
        .withColumn(
            "new_file_id",
            _value_where(F.col("age") == 1, F.col("file_id")).over(match_window),
        )
        .withColumn(
            "old_file_id",
            _value_where(F.col("age") == 2, F.col("file_id")).over(match_window),
        )
        .where(F.isnotnull("old_file_id"))
    )
    version_cols = ("old_file_id", "new_file_id")
    ball_values = F.struct(*BALL_VALUES)
    comparison_df = (
        flatten.balls(latest_two_df, keep=version_cols)
        .groupBy(*BALL_KEY, *version_cols)
        .agg(
            _value_where(F.col("file_id") == F.col("old_file_id"), ball_values).alias(
                "old"
            ),
            _value_where(F.col("file_id") == F.col("new_file_id"), ball_values).alias(
                "new"
            ),
        )
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return comparison_df.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *BALL_KEY,
        change_type.alias("change"),
        *version_cols,
        F.col("old.batter").alias("old_batter"),
        F.col("new.batter").alias("new_batter"),
        F.col("old.runs").alias("old_runs"),
        F.col("new.runs").alias("new_runs"),
    )


def _value_where(condition: Column, value: Column) -> Column:
    """Build an aggregate returning the value of the single row matching the condition, or null."""
    return F.max(F.when(condition, value))
