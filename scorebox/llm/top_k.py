"""Exact top-k inner product search, using histogram-based selection instead of a full sort.

Queries and candidates are partitioned into blocks, and each pair of blocks (a tile) is scored by
one task. On each pass, tasks build histograms of the scores at or above each query's ``floor``, a
lower bound on its kth score. Spark merges the histograms and raises the bound to the bin containing
the kth score. The next pass subdivides that bin, until the bin width is 1. A final pass keeps the
scores that meet the bound. Scores are recomputed on every pass, so the full score matrix is never
stored or shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebox.llm.arrays import flatten_list_column
from scorebox.llm.staging import staged, temporary_stages

_LONG_RANGE = 2**63
_SCORE_BATCH_SIZE = 1 << 20


def quantise_embeddings(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return (vec_id, vector), quantising each component x of ``embedding`` to floor(scale * x).

    Drops rows with a null id or embedding, or with a null or non-finite component. Raises an error
    if a quantised component overflows 64 bits.
    """

    def quantise(x: Column) -> Column:
        in_range = (x * scale >= -float(_LONG_RANGE)) & (x * scale < float(_LONG_RANGE))
        overflow_error = F.raise_error("A component does not fit in 64 bits.")
        return F.when(in_range, F.floor(x * scale)).otherwise(overflow_error)

    components = F.col("embedding").cast("array<double>")
    all_finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.where(F.col("vec_id").isNotNull() & all_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(components, quantise).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bin_bits: int = 10,
    block_components: int = 1 << 20,
) -> DataFrame:
    """Return up to k highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs must be in the format returned by :func:`quantise_embeddings`. Candidates with the
    query's id are excluded, and ties are broken by ascending vec_id. Queries are deduplicated, but
    duplicate candidates are ranked separately. Shorter vectors are zero-padded, and empty input
    returns no rows. Scores are exact, and a score that overflows 64 bits raises an error.

    Each pass resolves ``bin_bits`` bits of the kth score. Each block holds about
    ``block_components`` vector components, or a single vector that exceeds that size.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("Both k and bin_bits must be at least 1.")
    spark = queries.sparkSession
    with temporary_stages(spark) as stage:
        projection = ("vec_id", "vector", F.monotonically_increasing_id().alias("row"))
        queries = stage(
            queries.select("vec_id", "vector").distinct().select(*projection)
        )
        candidates = stage(candidates.select(*projection))
        rows, max_query_norm = _compute_vector_stats(queries, block_components)
        columns, max_candidate_norm = _compute_vector_stats(
            candidates, block_components
        )
        columns = max(columns, spark.sparkContext.defaultParallelism // rows)
        map_tiles = partial(_map_score_tiles, candidates, rows, columns)

        # Scores are bounded by the product of the norms; the margin covers rounding error.
        bound = min(int(max_query_norm * max_candidate_norm * 1.001) + 1, _LONG_RANGE)
        bounded_queries = queries.withColumn("floor", F.lit(-bound).cast("long"))
        for shift in reversed(range(0, (2 * bound - 1).bit_length(), bin_bits)):
            histogram_fn = partial(_build_histograms, k, shift, 1 << bin_bits)
            histograms = map_tiles(
                bounded_queries, histogram_fn, "row long, edge long, count long"
            )
            bounded_queries = queries.join(
                stage(_refine_lower_bounds(histograms, k)), "row"
            )

        schema = "row long, query_id long, vec_id long, score long"
        rank_window = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        ranked = map_tiles(
            bounded_queries, partial(_filter_by_lower_bound, k), schema
        ).select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return staged(ranked.where(F.col("rank") <= k))


def _compute_vector_stats(
    vectors: DataFrame, block_components: int
) -> tuple[int, float]:
    """Return the number of blocks required and the maximum L2 norm of the vectors."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    size, max_squared_norm = vectors.agg(
        F.sum(F.size("vector") + 1), F.max(squared_norm)
    ).first()
    return 1 + (size or 0) // block_components, math.sqrt(max_squared_norm or 0)


def _map_score_tiles(
    candidates: DataFrame,
    rows: int,
    columns: int,
    queries: DataFrame,
    use: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``use(queries, candidate_ids, scores, others)`` to the score matrix in batches.

    The matrix is tiled into ``rows`` query blocks by ``columns`` candidate blocks, and each score
    appears in exactly one batch. ``others`` is a boolean mask that excludes self-matches.
    """

    def replicate(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        block_id = (
            F.pmod(F.xxhash64("row"), F.lit(num_blocks)).cast("int").alias(block_col)
        )
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
            replica_col
        )
        return df.select("*", block_id, replica_id)

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("vec_id")
        is_query = tile["floor"].is_valid().to_numpy()
        vectors = _to_matrix(tile["vector"])
        ids = tile["vec_id"].to_numpy()
        scorer = _make_scorer(vectors[~is_query])
        candidate_ids = ids[~is_query]
        query_idx = np.flatnonzero(is_query)
        batch_size = 1 + _SCORE_BATCH_SIZE // len(tile)
        for start in range(0, len(query_idx), batch_size):
            batch_idx = query_idx[start : start + batch_size]
            others = ids[batch_idx, None] != candidate_ids
            scores = scorer(vectors[batch_idx], others)
            yield use(
                tile.drop_columns("vector").take(batch_idx),
                candidate_ids,
                scores,
                others,
            )

    tiles = replicate(queries, "down", rows, "across", columns).unionByName(
        replicate(candidates, "across", columns, "down", rows), allowMissingColumns=True
    )
    # Tiles are compute-heavy for their size, so set the partition count to prevent AQE coalescing.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = tiles.repartition(num_partitions, "down", "across")
    return tiles.groupBy("down", "across").applyInArrow(score_tile, schema)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, lengths = flatten_list_column(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = components
    return matrix


def _make_scorer(
    candidates: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a scorer that uses the fastest numeric type in which all partial sums are exact."""
    float_candidates = candidates.astype(float).T
    max_magnitude = np.abs(float_candidates).max(initial=0)

    def score(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
        sum_bound = np.abs(queries.astype(float)).sum(axis=1).max() * max_magnitude
        if sum_bound < 2**53:
            return (queries.astype(float) @ float_candidates).astype(np.int64)
        if sum_bound < 2**62:
            return queries @ candidates.T
        exact_scores = np.where(
            others, queries.astype(object) @ candidates.astype(object).T, 0
        )
        if np.any((exact_scores < -_LONG_RANGE) | (exact_scores >= _LONG_RANGE)):
            raise OverflowError("A score does not fit in 64 bits.")
        return exact_scores.astype(np.int64)

    return score


def _build_histograms(
    k: int,
    shift: int,
    bins: int,
    queries: pa.Table,
    _: np.ndarray,
    scores: np.ndarray,
    others: np.ndarray,
) -> pa.RecordBatch:
    """Build each query's score histogram, starting at its lower bound, with an overflow bin.

    Bins with at least k scores above them cannot contain the kth score and are pruned. Offsets from
    the lower bound are unsigned because they can need all 64 bits.
    """
    lower_bounds = queries["floor"].to_numpy()
    query_idx, candidate_idx = np.nonzero(others & (scores >= lower_bounds[:, None]))
    offsets = (scores[query_idx, candidate_idx] - lower_bounds[query_idx]).view(
        np.uint64
    )
    bin_idx = np.minimum(offsets >> shift, bins).astype(np.int64)
    counts = np.bincount(
        query_idx * (bins + 1) + bin_idx, minlength=len(lower_bounds) * (bins + 1)
    )
    counts = counts.reshape(len(lower_bounds), bins + 1)
    num_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, top_bins = np.nonzero((counts > 0) & (num_above < k))
    return pa.record_batch(
        {
            "row": queries["row"].to_numpy()[query_idx],
            "edge": lower_bounds[query_idx] + (top_bins << shift),
            "count": counts[query_idx, top_bins],
        }
    )


def _refine_lower_bounds(histograms: DataFrame, k: int) -> DataFrame:
    """Return the lower edge of the bin containing each query's kth score.

    Queries with fewer than k scores use the bin containing their lowest score.
    """
    num_above = F.sum("count").over(
        Window.partitionBy("row").orderBy(F.desc("edge"))
    ) - F.col("count")
    bin_counts = histograms.groupBy("row", "edge").agg(F.sum("count").alias("count"))
    top_bins = bin_counts.withColumn("above", num_above).where(F.col("above") < k)
    return top_bins.groupBy("row").agg(F.min("edge").alias("floor"))


def _filter_by_lower_bound(
    k: int,
    queries: pa.Table,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    others: np.ndarray,
) -> pa.RecordBatch:
    """Keep scores above the lower bound, plus up to k ties at the bound, smallest ids first."""
    lower_bounds = queries["floor"].to_numpy()[:, None]
    ties = others & (scores == lower_bounds)
    query_idx, candidate_idx = np.nonzero(
        others & (scores > lower_bounds) | ties & (ties.cumsum(axis=1) <= k)
    )
    return pa.record_batch(
        {
            "row": queries["row"].to_numpy()[query_idx],
            "query_id": queries["vec_id"].to_numpy()[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores[query_idx, candidate_idx],
        }
    )
