"""Join stored deliveries with their extras and dismissals.

Most jobs start from *ball rows*: one row per ball key, with columns from the delivery table and

- ``sequence``, which orders the balls of an innings;
- the five kinds of extras, 0 where none are recorded;
- ``dismissals``, an array of (player_out, type), empty if nobody was out.

Stored tables can contain duplicate rows and orphan rows with no matching delivery. Both are dropped
here. A deduplicated innings is bounded by the size of one match document, so window partitions by
innings stay small regardless of how often a team plays or a row was duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebox.functions import cricket
from scorebox.functions.cricket import EXTRA_KINDS
from scorebox.functions.numbers import coalesce_zero
from scorebox.keys import BALL_KEY, BALL_ORDER, INNINGS_KEY
from scorebox.operators.lookups import split_by_bloom_filter
from scorebox.operators.relational import null_safe_join, union_all

BALL_PLAYERS = ("batter", "bowler", "non_striker")
BALL_COUNTS = ("extras", "runs", "total_runs", "wickets")
BALL_VALUES = (*BALL_PLAYERS, *BALL_COUNTS)

# A block spans 2**6 overs of 2**6 ball numbers each, enough for a whole limited-overs innings.
_BLOCK_BITS = 6


def build_ball_rows(
    delivery: DataFrame,
    value_cols: Sequence[str],
    extras: DataFrame | None = None,
    wickets: DataFrame | None = None,
) -> DataFrame:
    """Build ball rows with the given delivery columns and, optionally, extras and dismissals.

    A single shuffle both deduplicates and joins the tables: they are unioned and collected into
    sets per block of an innings. Duplicates are removed map-side, a block never exceeds 4,096
    balls, and its key is shuffled only once. Each block's balls are emitted contiguously and in
    order, so the next aggregation can reduce them map-side.
    """
    return _union_and_group_balls(delivery, value_cols, extras, wickets).drop(
        "_has_extras"
    )


def _union_and_group_balls(
    delivery: DataFrame,
    value_cols: Sequence[str],
    extras: DataFrame | None,
    wickets: DataFrame | None,
) -> DataFrame:
    tables = {"_balls": delivery, "_extras": extras, "_wickets": wickets}
    entry_structs = {
        "_balls": F.struct(*BALL_ORDER, *value_cols),
        "_extras": _ball_entry_struct(*EXTRA_KINDS).withField(
            "place", F.struct(*BALL_ORDER)
        ),
        "_wickets": _ball_entry_struct("player_out", "type"),
    }
    input_names = [name for name, table in tables.items() if table is not None]
    unioned = union_all(
        tables[name].select(*BALL_KEY, entry_structs[name].alias(name))
        for name in input_names
    )
    blocks = (
        unioned.groupBy(
            *INNINGS_KEY,
            *[F.shiftright(col_name, _BLOCK_BITS) for col_name in BALL_ORDER],
        )
        .agg(*[F.sort_array(F.collect_set(name)).alias(name) for name in input_names])
        .withColumns(
            {f"{name}_on": F.col(name)["sequence"] for name in input_names[1:]}
        )
    )
    detail_cols = []
    if extras is not None:
        ball_extras = F.get(
            "_extras", F.array_position("_extras_on", F.col("sequence")) - 1
        )["row"]
        detail_cols += [
            coalesce_zero(ball_extras[kind]).alias(kind) for kind in EXTRA_KINDS
        ]
        extras_positions = F.col("_extras")["place"]
        detail_cols.append(
            F.array_contains(extras_positions, F.struct(*BALL_ORDER)).alias(
                "_has_extras"
            )
        )
    if wickets is not None:
        detail_cols.append(_dismissals_on_ball().alias("dismissals"))
    return (
        blocks.select("*", F.inline("_balls"))
        .withColumn("sequence", cricket.ball_sequence())
        .select(*BALL_KEY, "sequence", *value_cols, *detail_cols)
    )


def _ball_entry_struct(*columns: str) -> Column:
    return F.struct(
        cricket.ball_sequence().alias("sequence"), F.struct(*columns).alias("row")
    )


def _dismissals_on_ball() -> Column:
    """Slice out this ball's dismissals, which are contiguous because the block is sorted by ball."""
    sequence = F.col("sequence")
    first_position = F.array_position("_wickets_on", sequence)
    count = F.array_size("_wickets_on") - F.array_size(
        F.array_remove("_wickets_on", sequence)
    )
    return F.when(
        first_position > 0, F.slice("_wickets", first_position, count)["row"]
    ).otherwise(F.array())


def prefilter_deliveries(details: DataFrame, delivery: DataFrame) -> DataFrame:
    """Bloom-filter deliveries by the keys in ``details``, with no shuffle. May keep false positives."""
    candidates, _ = split_by_bloom_filter(
        delivery, details.select(*BALL_KEY), details.count()
    )
    return candidates


def extras_with_balls(delivery: DataFrame, extras: DataFrame) -> DataFrame:
    """Join each extras row to its ball's batter, bowler and runs, and flag wides and no-balls."""
    value_cols = ("batter", "bowler", "runs", "extras")
    candidates = _union_and_group_balls(
        prefilter_deliveries(extras, delivery), value_cols, extras, None
    )
    balls = candidates.where("_has_extras").drop("sequence", "_has_extras")
    return balls.withColumns(
        {"is_wide": cricket.is_wide(), "is_noball": cricket.is_noball()}
    )


def dismissals_with_balls(delivery: DataFrame, wickets: DataFrame) -> DataFrame:
    """Join each dismissal to its ball's batter and bowler, and flag whether the bowler is credited."""
    return (
        build_ball_rows(
            prefilter_deliveries(wickets, delivery),
            ("batter", "bowler"),
            wickets=wickets,
        )
        .select(*BALL_KEY, F.inline("dismissals"), "batter", "bowler")
        .withColumn("credited", cricket.is_credited(F.col("type")))
    )


def with_fielders(dismissals: DataFrame, fielders: DataFrame) -> DataFrame:
    """Add ``fielders``: the ball's sorted, comma-separated fielder ids, or null."""
    fielder_ids = F.array_join(F.sort_array(F.collect_set("id")), ",").alias("fielders")
    return null_safe_join(
        dismissals,
        fielders.groupBy(*BALL_KEY).agg(fielder_ids).hint("merge"),
        BALL_KEY,
        "left",
    )


def ball_order_window(*partition_cols: str) -> WindowSpec:
    """Return a window in ball order, partitioned by innings and any extra columns, such as a player."""
    return Window.partitionBy(*INNINGS_KEY, *partition_cols).orderBy(*BALL_ORDER)


def running_total(value: Column | str, *partition_cols: str) -> Column:
    """Return the cumulative sum over the innings, including the current ball."""
    window = ball_order_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(value).over(window)


def exclusive_running_total(value: Column | str) -> Column:
    """Return the cumulative sum over the preceding balls of the innings, or 0 for the first ball."""
    return coalesce_zero(
        F.sum(value).over(
            ball_order_window().rowsBetween(Window.unboundedPreceding, -1)
        )
    )
