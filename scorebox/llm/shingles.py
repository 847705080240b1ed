"""Build each document's set of word shingles, ordered for prefix filtering.

Shingles are sorted by ascending document frequency. If two sets in that order overlap in ``o``
shingles, then their prefixes of length ``size - o + m`` share at least ``m``. A longer prefix costs
more index lookups but leaves fewer candidate pairs to verify, so ``m`` is chosen per document to
minimize the estimated cost (Wang, Li and Feng, 2012).
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import lengths_to_offsets, find_run_starts
from scorebox.llm.blocks import BLOCK_BYTES, MAX_COUNT, Block, Blocks
from scorebox.llm.documents import DOC_KEY
from scorebox.llm.staging import Stage, temporary_stages

Numbers = TypeVar("Numbers")

# Approximate cost of verifying a pair, in index entries per shingle of the document.
_VERIFICATION_COST = 0.25
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SET_SCHEMA = (
    "size long, digest binary, matches long, prefix array<long>, rest array<long>"
)
_SET_ARROW_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "matches": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "rest": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``width``-word shingles reach the Jaccard ``threshold``.

    The other fields only affect performance. ``most_matches`` caps the required prefix overlap.
    A shingle in more than ``crowd`` prefixes is a hot key, and its documents are compared in tiles
    of about ``tile_shingles`` shingles per side.
    """

    width: int = 5
    threshold: float = 0.8
    most_matches: int = 8
    crowd: int = 64
    tile_shingles: int = 1 << 19
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and up to 1."
            )
        if self.most_matches < 1 or not 1 <= self.crowd < MAX_COUNT:
            raise ValueError(
                f"most_matches must be positive and crowd below {MAX_COUNT}."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors for pairs exactly at it."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def reached(self, overlap: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether two sets meet the Jaccard threshold. Accepts columns or arrays."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * (denominator + numerator) >= size_sum * numerator


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes. Text under ``width`` words is one shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = max(1, min(width, len(word_hashes)))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_HASH_MULTIPLIER)
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(hashes)
    return hashes[find_run_starts(hashes)]


def build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return each document's key, unique ``row`` ID, shingle set ``size`` and 128-bit ``digest``.

    ``prefix`` and ``rest`` list the set in order, and ``matches`` is the required prefix overlap
    ``m``. Shingles unique to one document sort first and are omitted because they cannot match. If
    they fill the prefix, the document has no near-duplicates and both lists are empty.
    """
    with temporary_stages(docs.sparkSession) as stage_blocks:
        shingle_sets = Blocks.of(
            docs, stage_blocks, similarity.block_bytes
        ).with_counts(
            lambda block: np.concatenate(_shingle_block(block, similarity)),
            partial(_build_set_table, similarity),
            f"doc_id long, text_hash long, {_SET_SCHEMA}",
        )
        return stage(shingle_sets.withColumn("row", F.monotonically_increasing_id()))


def choose_adaptive_prefix(
    frequencies: np.ndarray, similarity: SimilarityConfig
) -> tuple[int, int]:
    """Return the prefix length and required overlap, given a set's ascending shingle frequencies.

    Each prefix shingle probes one index entry per other document that contains it. A candidate
    needs ``m`` of those entries, which bounds the candidate count. A prefix is never extended if it
    would then contain a hot shingle, because matches on hot shingles are not counted.
    """
    size, (numerator, denominator) = (
        len(frequencies),
        similarity.ratio.as_integer_ratio(),
    )
    min_length = size * (denominator - numerator) // denominator + 1
    hot_start = np.searchsorted(frequencies, similarity.crowd, "right")
    max_length = min(min_length + similarity.most_matches - 1, hot_start)
    if max_length <= min_length:
        return min_length, 1
    entry_counts = np.cumsum(frequencies[:max_length] - 1.0)[min_length - 1 :]
    candidate_counts = entry_counts // np.arange(1, len(entry_counts) + 1)
    extra_length = int(
        np.argmin(entry_counts + candidate_counts * size * _VERIFICATION_COST)
    )
    return min_length + extra_length, 1 + extra_length


def _shingle_block(block: Block, similarity: SimilarityConfig) -> list[np.ndarray]:
    return [shingle_hashes(text, similarity.width) for text in block.texts()]


def _build_set_table(
    similarity: SimilarityConfig,
    block: Block,
    count: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    shingle_sets = _shingle_block(block, similarity)
    frequencies = np.split(
        count(np.concatenate(shingle_sets)),
        lengths_to_offsets(list(map(len, shingle_sets)))[1:-1],
    )
    records = pa.array(
        list(map(partial(_build_set_record, similarity), shingle_sets, frequencies)),
        _SET_ARROW_TYPE,
    )
    keys = {name: block.documents.field(name) for name in DOC_KEY}
    return pa.table(
        keys | {field.name: records.field(field.name) for field in _SET_ARROW_TYPE}
    )


def _build_set_record(
    similarity: SimilarityConfig, hashes: np.ndarray, frequencies: np.ndarray
) -> tuple:
    order = np.argsort(frequencies, kind="stable")
    prefix_length, required_overlap = choose_adaptive_prefix(
        frequencies[order], similarity
    )
    sorted_hashes = hashes[order].view(np.int64)
    prefix = sorted_hashes[np.count_nonzero(frequencies == 1) : prefix_length]
    suffix = sorted_hashes[prefix_length:] if len(prefix) else prefix
    return len(hashes), xxhash.xxh3_128_digest(hashes), required_overlap, prefix, suffix
