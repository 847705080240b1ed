"""Mix data sources according to target weights that change during training.

Training runs from position 0 to position 1. A source's *schedule* lists its weight at evenly
spaced positions, with linear interpolation in between. The schedule's integral is the source's
overall weight, which determines its target word count. Scaled to that target, the integral up to a
position is the source's cumulative demand in words. Its documents are shuffled and repeated each
epoch, and each copy is assigned the position at which cumulative demand reaches its midpoint.

Words are delimited by ASCII whitespace. A null source is treated as a regular source. Sources
without a schedule have zero weight, and documents without words are never sampled. Duplicate rows
are separate documents. Results depend only on the rows and the seed, not on partitioning. Empty
input returns no rows. Very long texts are counted and sampled whole, like any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero, sum_if
from scorebox.llm.documents import text_or_empty
from scorebox.llm.staging import staged, temporary_stages, materialize_sequentially
from scorebox.operators.ordered_groups import OrderedGroups
from scorebox.operators.relational import null_safe_join

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICE_KEY = ["queue", "slice"]
_SLICES_PER_PARTITION = 16
_NUM_POSITION_RANGES = 4
_CODEC = "zstd"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus's words, up to ``max_epochs`` per source."""

    scale: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.scale < 0 or self.max_epochs < 1:
            raise ValueError("A mix needs a scale of 0 or more and at least one epoch.")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return (source, weights) rows, assigned round-robin in code point order with nulls last."""
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    ranked = OrderedGroups.of(sources, (), ("is_null", "source")).with_running_totals(
        n=F.lit(1)
    )
    return ranked.rows.select(
        "source", schedule_array[(F.col("n") - 1) % len(schedules)].alias("weights")
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the per-document sampling plan, given one (source, weights) row per source.

    Returns doc_id, ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken``, ``source``, and the ``positions`` of its copies. Documents are sampled whole, so each
    source's total is within half a document of its target. Targets are capped at ``max_epochs``,
    and the excess is redistributed to the other sources by weight.
    """
    return _assign_positions(
        docs, F.struct("doc_id", "source"), schedules, config
    ).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "row.source",
        "positions",
    )


def build_ordered_mix(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by :func:`plan_mix`, one per copy, range-sorted by position."""
    return _explode_sorted_copies(
        _assign_positions(docs, F.struct("*"), schedules, config)
    ).select("row.*")


def write_mix(
    docs: DataFrame, schedules: DataFrame, folder: str, config: MixConfig = MixConfig()
) -> DataFrame:
    """Write the mix to a new folder in training order and return per-document usage.

    The Parquet files contain each copy's ``position``, its document as ``row``, and an ``entry`` ID
    shared by all copies of a document. Returns the columns of :func:`plan_mix`, with ``taken`` and
    ``positions`` computed from the written copies.

    Position ranges are sorted and written one at a time, so the disk never holds shuffle files for
    the whole mix alongside the output.
    """
    positioned = _assign_positions(docs, F.struct("*"), schedules, config)
    metric_cols = ("size", "source_size", "target")
    entry_id = F.monotonically_increasing_id().alias("entry")
    with temporary_stages(docs.sparkSession, compression=_CODEC) as stage:
        positioned = stage(
            positioned.select(entry_id, "row", "draw", "positions", *metric_cols)
        )
        batches = [
            batch.select("position", "entry", "size", "row")
            for batch in _split_by_position(positioned)
        ]
        copies = materialize_sequentially(batches, folder, compression=_CODEC)
        doc_metadata = staged(
            positioned.select("entry", "row.doc_id", "row.source", *metric_cols)
        )
    usage = copies.groupBy("entry").agg(
        F.sum("size").alias("taken"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    return doc_metadata.join(usage.hint("merge"), "entry", "left").select(
        "doc_id",
        *metric_cols,
        coalesce_zero("taken").alias("taken"),
        "source",
        F.coalesce("positions", F.array()).alias("positions"),
    )


def _split_by_position(positioned: DataFrame) -> list[DataFrame]:
    """Split the copies into consecutive, sorted position ranges of roughly equal row count."""
    probabilities = [i / _NUM_POSITION_RANGES for i in range(1, _NUM_POSITION_RANGES)]
    boundaries = positioned.select(F.explode("positions").alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )

    def select_range(start: float, end: float) -> DataFrame:
        # The last range has no upper bound, since Spark sorts NaN after infinity.
        in_range = F.filter(
            "positions", lambda pos: (pos >= start) & ((pos < end) | (end == inf))
        )
        return _explode_sorted_copies(positioned.withColumn("positions", in_range))

    return [
        select_range(start, end) for start, end in pairwise([-inf, *boundaries, inf])
    ]


def _explode_sorted_copies(positioned: DataFrame) -> DataFrame:
    copies = positioned.withColumn("position", F.explode_outer("positions"))
    return copies.where("position IS NOT NULL").orderBy("position", "draw")


def _assign_positions(
    docs: DataFrame, payload: Column, schedules: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign training positions, slicing each source by hash range to spread it across tasks."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (num_partitions * _SLICES_PER_PARTITION).bit_length()
    sort_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    rows = docs.select(
        payload.alias("row"),
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size"),
        sort_hash.alias("draw"),
        "source",
        # A non-null join key lets the join and the window below share one shuffle.
        F.to_json(F.struct("source")).alias("queue"),
        F.shiftright(sort_hash, 64 - slice_bits).alias("slice"),
    )
    slices = staged(
        rows.groupBy("source", *_SLICE_KEY).agg(F.sum("size").alias("words"))
    )
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = staged(
        _with_schedule_integrals(null_safe_join(sources, schedules, ["source"], "left"))
    )
    sources = _with_targets(sources, config).hint("shuffle_hash")
    slice_offsets = slices.withColumn(
        "start", _exclusive_running_sum("words", ["source"], "slice")
    )
    slice_offsets = null_safe_join(slice_offsets, sources, ["source"]).hint(
        "shuffle_hash"
    )
    with_midpoints = (
        rows.drop("source")
        .join(slice_offsets, _SLICE_KEY)
        .withColumn(
            "middle",
            F.col("start")
            + _exclusive_running_sum("size", _SLICE_KEY, "draw")
            + F.col("size") / 2,
        )
    )
    epochs = F.sequence(F.lit(0), F.lit(config.max_epochs - 1))
    word_offsets = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.col("middle")
    )
    sampled_offsets = F.filter(
        word_offsets, lambda words: (words < F.col("target")) & (F.col("size") > 0)
    )
    return with_midpoints.withColumn(
        "positions", F.transform(sampled_offsets, _invert_cumulative_demand)
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_col: str
) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce_zero(F.sum(value_col).over(window))


def _with_schedule_integrals(sources: DataFrame) -> DataFrame:
    """Add each schedule's cumulative integral per point. Null and negative weights count as 0."""
    clamped = F.transform(
        "weights", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant = F.array_repeat(F.coalesce(F.get(clamped, 0), F.lit(0.0)), 2)
    schedules = sources.select(
        "source",
        "source_size",
        F.when(F.size("weights") > 1, clamped).otherwise(constant).alias("weights"),
    )
    weights = F.col("weights")
    num_segments = F.size("weights") - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2 / num_segments
        ),
    )
    return schedules.withColumn("areas", areas).withColumn(
        "weight", F.element_at("areas", -1)
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by water-filling, so uncapped sources cover the remaining budget.

    Weights are summed as decimals so that the total does not depend on row order.
    """
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")
    words_per_weight, prev_capped_words = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        words, capped_words, uncapped_weight = sources.agg(
            coalesce_zero(F.sum("source_size")),
            sum_if(is_capped, cap),
            sum_if(~is_capped, weight.cast("decimal(38, 18)")),
        ).first()
        if capped_words == prev_capped_words or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (config.scale * words - capped_words) / float(uncapped_weight),
        )
        prev_capped_words = capped_words


def _invert_cumulative_demand(words: Column) -> Column:
    """Map a word offset to a position by inverting the piecewise quadratic cumulative demand."""
    weights = F.col("weights")
    areas = F.col("areas")
    num_segments = F.size("weights") - 1
    target_area = words / F.col("target") * F.col("weight")
    segment = (
        F.least(F.size(F.filter(areas, lambda area: area <= target_area)), num_segments)
        - 1
    )
    residual = (target_area - areas[segment]) * num_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    end_weight = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * residual, F.lit(0.0))
    )
    return (
        segment + coalesce_zero(F.try_divide(2 * residual, start_weight + end_weight))
    ) / num_segments
