"""Audit the uniqueness, referential integrity and totals that the stored tables cannot declare."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.functions.cricket import EXTRA_KINDS
from scorebox.keys import BALL_KEY, MATCH_KEY
from scorebox.operators.key_sets import find_missing_keys, deduplicate_rows
from scorebox.operators.lookups import semi_join
from scorebox.operators.relational import union_all
from scorebox.scoring.balls import BALL_COUNTS, BALL_PLAYERS, build_ball_rows
from scorebox.sources.scratch import materialize

_BALL_DETAIL_TABLES = ("wickets", "extras", "fielder_wickets")


def count_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each rule, per table and match, across the six match tables.

    - ``copy``: the row duplicates another. The other rules count deduplicated rows.
    - ``no_match``: the row's match is missing from the match table.
    - ``no_ball``: the row's ball is missing from the delivery table.
    - ``no_dismissal``: a fielder row's ball is missing from the wickets table.
    - ``not_on_roster``: a ball's batter, bowler or non-striker is missing from the match roster.
    """
    delivery_df = tables["delivery"].select(*BALL_KEY, *BALL_PLAYERS)
    deduplicated = {
        name: deduplicate_rows(df)
        for name, df in {**tables, "delivery": delivery_df}.items()
    }
    details_df = materialize(
        _label_keys_by_table(
            {name: deduplicated.pop(name) for name in _BALL_DETAIL_TABLES}
        )
    )
    distinct_counts_df = materialize(
        _count_per_match(union_all([details_df, _label_keys_by_table(deduplicated)]))
    )
    fielders_df = details_df.where("table_name = 'fielder_wickets'")
    violations_by_rule = {
        "copy": union_all(
            [
                _label_keys_by_table(tables),
                distinct_counts_df.withColumn("count", -F.col("count")),
            ]
        ),
        "no_match": _find_unmatched_rows(
            distinct_counts_df, tables["match"], MATCH_KEY
        ),
        "no_ball": _find_unmatched_rows(details_df, delivery_df, BALL_KEY),
        "no_dismissal": _find_unmatched_rows(fielders_df, tables["wickets"], BALL_KEY),
        "not_on_roster": _label_keys_by_table(
            {
                "delivery": _find_off_roster_deliveries(
                    delivery_df, tables["player_match"]
                )
            }
        ),
    }
    violations_df = union_all(
        df.withColumn("rule", F.lit(rule)) for rule, df in violations_by_rule.items()
    )
    return (
        _count_per_match(violations_df, "rule")
        .where("count > 0")
        .withColumnRenamed("count", "bad_rows")
    )


def _label_keys_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables' keys, each with its ``table_name`` and the row ``count`` it represents."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            *[key for key in BALL_KEY if key in df.columns],
            "count" if "count" in df.columns else F.lit(1).alias("count"),
        )
        for name, df in tables.items()
    )


def _count_per_match(df: DataFrame, *extra_keys: str) -> DataFrame:
    return df.groupBy("table_name", *extra_keys, *MATCH_KEY).agg(
        F.sum("count").alias("count")
    )


def _find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    return semi_join(
        df,
        materialize(
            find_missing_keys(df.select(*join_keys), reference_df.select(*join_keys))
        ),
    )


def _find_off_roster_deliveries(
    delivery_df: DataFrame, roster_df: DataFrame
) -> DataFrame:
    ball_players_df = delivery_df.withColumn(
        "player_id", F.explode(F.array(*BALL_PLAYERS))
    )
    return (
        _find_unmatched_rows(ball_players_df, roster_df, (*MATCH_KEY, "player_id"))
        .drop("player_id")
        .distinct()
    )


def find_unreconciled_balls(
    delivery_df: DataFrame, extras_df: DataFrame, wickets_df: DataFrame
) -> DataFrame:
    """Return one row per ball and field whose ``stated`` and ``derived`` values differ."""
    derived_values = {
        "total_runs": _sum_columns("runs", "extras"),
        "extras": _sum_columns(*EXTRA_KINDS),
        "wickets": F.array_size("dismissals").cast("long"),
    }
    checks = [
        F.struct(
            F.lit(field).alias("field"),
            _sum_columns(field).alias("stated"),
            value.alias("derived"),
        )
        for field, value in derived_values.items()
    ]
    return (
        build_ball_rows(delivery_df, BALL_COUNTS, extras_df, wickets_df)
        .select(*BALL_KEY, F.inline(F.array(*checks)))
        .where("stated <> derived")
    )


def _sum_columns(first_column: str, *other_columns: str) -> Column:
    return sum(map(F.col, other_columns), start=F.col(first_column).cast("long"))
