"""Join, union and ranking helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions.sql_text import quoted


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but with null-safe key equality.

    Also use it to join rows to their own per-key aggregates. A plain join would reuse the
    aggregation's shuffle, so AQE could neither see how small the result is nor split a skewed key.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(quoted(key)).eqNullSafe(F.col(quoted(alias)))
        for key, alias in aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined_df.drop(*aliases.values())


def bucketed_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join bucketed tables on keys that include ``match_number``, treating its nulls as equal.

    A null-safe comparison would shuffle both tables. Instead, rows with a match number are joined
    bucket by bucket, and those without, which share one bucket, are joined on the other keys.
    """
    has_number = F.isnotnull("match_number")
    other_keys = [key for key in keys if key != "match_number"]
    null_key_df = left.where(~has_number).join(
        right.where(~has_number).drop("match_number"), other_keys, how
    )
    return (
        left.where(has_number)
        .join(right.where(has_number), list(keys), how)
        .unionByName(null_key_df)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the single row with the highest version for each key.

    Spark applies the limit within each input partition first, so a key with many versions or
    duplicates shuffles at most one row per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def with_rank(
    df: DataFrame, rank_col: str, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add each row's rank within its group by ascending ``sort_key``, like SQL ``RANK()``.

    The window runs over counts per distinct sort key rather than individual rows, so groups can be
    any size as long as the sort key has low cardinality. ``df`` is read twice.
    """
    keyed_df = df.withColumn("_cost", sort_key)
    window = Window.partitionBy(*keys).orderBy("_cost")
    rank = F.sum("count").over(window) - F.col("count") + 1
    counts_df = keyed_df.groupBy(*keys, "_cost").count()
    ranks_df = counts_df.select(*keys, "_cost", rank.cast("int").alias(rank_col))
    return null_safe_join(keyed_df, ranks_df, [*keys, "_cost"]).drop("_cost")
