"""Row counts and column profiles reported by jobs that write tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.functions.sql_text import quoted
from scorebox.operators.relational import union_all
from scorebox.warehouse.database import Database

# Output column name for each match table's row count.
_ROW_COUNT_COLUMNS = {
    "match": "match_count",
    "player_match": "players",
    "delivery": "deliveries",
    "wickets": "dismissals",
    "extras": "extra_balls",
    "fielder_wickets": "fielders",
}
_CONTROL_TOTALS = ("total_runs", "runs_scored")


def summarize_match_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Compute row counts and run totals for the six match tables, per match or season."""
    table_dfs = [
        tables[name].select(
            *keys,
            F.lit(1).alias(count_column),
            *[total for total in _CONTROL_TOTALS if total in tables[name].columns],
        )
        for name, count_column in _ROW_COUNT_COLUMNS.items()
    ]
    combined_df = union_all(table_dfs)
    sum_columns = [
        name
        for name in (*_ROW_COUNT_COLUMNS.values(), *_CONTROL_TOTALS)
        if name in combined_df.columns
    ]
    return combined_df.groupBy(*keys).agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in sum_columns]
    )


def count_rows_by_season(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Count rows per ``table_name`` and season. Season is null for tables without that column."""
    labelled_dfs = [
        df.select(
            F.lit(table_name).alias("table_name"), *{"season"}.intersection(df.columns)
        )
        for table_name, df in tables.items()
    ]
    return (
        union_all(labelled_dfs)
        .groupBy("table_name", "season")
        .agg(F.count("*").alias(count_column))
    )


def list_objects_by_season(database: Database) -> DataFrame:
    """List each table and view with its ``kind`` and row count by season, or 0 if it is empty."""
    kinds = [(name, database.kind(name)) for name in database.names()]
    object_structs = F.array(
        *[F.struct(F.lit(name), F.lit(kind)) for name, kind in kinds]
    )
    objects_df = database.spark.range(1).select(
        F.inline(object_structs).alias("table_name", "kind")
    )
    return objects_df.join(
        count_rows_by_season(database.tables()), "table_name", "left"
    ).select(
        F.col("table_name").alias("object_name"),
        "season",
        "kind",
        coalesce_zero("row_count").alias("row_count"),
    )


def profile_columns(
    tables: Mapping[str, DataFrame], **aggregations: Callable[[Column], Column]
) -> DataFrame:
    """Return each column's ordinal position, its table's row count and the given aggregates."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_profiles = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.count("*").alias("row_count"),
                *[
                    agg_fn(F.col(quoted(column))).alias(name)
                    for name, agg_fn in aggregations.items()
                ],
            )
            for position, column in enumerate(df.columns, start=1)
        ]
        return df.agg(F.array(*column_profiles).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())
