"""Deduplicate exact substrings across documents using longest previous factors (LPF).

A suffix's LPF is its longest common prefix with any suffix of an earlier document. If that is at
least ``length`` bytes, those bytes are a duplicate. The suffix array used to compute the factors is
built in independent buckets:

1. A suffix's *anchor* (minimizer) is the minimum hash of the byte n-grams in its first ``length``
   bytes, so suffixes that share those bytes have the same anchor. Adjacent suffixes usually share
   an anchor, and are shuffled together as one *segment* of text (Roberts et al., 2004).
2. Anchors are counted over the corpus. A segment whose anchor occurs once has no duplicates.
3. Each block deduplicates its remaining segments and partitions them by anchor. To avoid skew,
   suffixes with a hot anchor are partitioned individually by a hash of their text.
4. Each bucket sorts its suffixes, computes their factors and returns the matches to the blocks,
   which remove the duplicate spans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import (
    listed,
    lengths_to_offsets,
    packed,
    split_by_size,
    concat_ranges,
    find_run_starts,
    iter_run_slices,
    splitmix64,
    unpack_column,
)
from scorebox.llm.blocks import BLOCK_BYTES, MAX_COUNT, Block, Blocks
from scorebox.llm.documents import MAX_DOC_ID
from scorebox.llm.staging import staged
from scorebox.llm.suffix_arrays import to_byte_strings, longest_previous_factors

# A run of `count` consecutive suffixes, beginning at byte offset `start` of a block.
_WIRE_DTYPE = np.dtype([("start", "i4"), ("count", "i4"), ("doc_id", "i8")])
_SEGMENT_DTYPE = np.dtype([*_WIRE_DTYPE.descr, ("anchor", "u8")])
# A match marks a run as duplicate, or as inheriting the result of the run at offset `like`.
_MATCH_DTYPE = np.dtype([("start", "i4"), ("count", "i4"), ("like", "i4")])
_DUPLICATE_MARKER = -1
_COMPRESSION_THRESHOLD = 16
_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17

_MESSAGE_SCHEMA = "bucket long, stretches long, fields binary, text binary, block long"
_RESPONSE_SCHEMA = "bucket long, block long, fields binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for substring deduplication. ``length`` is the minimum match length in bytes.

    The other fields only affect performance. An anchor with at least ``hot_count`` occurrences is
    treated as a hot key.
    """

    length: int = 50
    hot_count: int = 4096
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.length < 8 or not 2 <= self.hot_count <= MAX_COUNT:
            raise ValueError(
                f"The length must be 8 or more, and hot_count 2 to {MAX_COUNT}."
            )

    @property
    def anchor_bytes(self) -> int:
        """The anchor n-gram size in bytes: about half of ``length``, aligned to 64-bit words."""
        return 8 * max(1, self.length // 16)

    @property
    def reach(self) -> int:
        """The number of candidate anchors per suffix, and so the maximum suffixes per segment."""
        return self.length - self.anchor_bytes + 1


def remove_repeated_passages(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs under a smaller doc_id.

    Returns per row: doc_id, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as
    end-exclusive byte offsets, the ``kept`` bytes, and their decoded ``text``, with partial
    characters replaced by U+FFFD. Substrings are matched against the original input and never span
    documents. Repeats within a document or between rows with equal IDs are not removed. Null IDs
    sort last. Empty input returns no rows. Each document is read in full by a single task, which
    needs memory of some tens of times the document's size.
    """
    blocks = Blocks.of(docs, staged, repeats.block_bytes)
    messages = blocks.with_counts(
        lambda block: _split_into_segments(block, repeats)["anchor"],
        partial(_build_block_messages, repeats, blocks.buckets),
        _MESSAGE_SCHEMA,
    )
    responses = messages.groupBy("bucket").applyInArrow(
        lambda rows: _find_bucket_duplicates(rows, repeats), _RESPONSE_SCHEMA
    )
    result = blocks.with_messages(
        responses, partial(_remove_duplicate_spans, repeats.length), _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _compute_anchors(words: np.ndarray, repeats: SubstringDedupConfig) -> np.ndarray:
    """Compute each suffix's anchor, given the 64-bit word at every byte offset along axis 0."""
    word_hashes = splitmix64(words.copy())
    hashes = word_hashes[: len(word_hashes) - repeats.anchor_bytes + 8]
    for offset in range(8, repeats.anchor_bytes, 8):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(hashes)]
        )
    window_size = 1
    while step := min(window_size, repeats.reach - window_size):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def _split_into_segments(block: Block, repeats: SubstringDedupConfig) -> np.ndarray:
    """Split each document's suffixes of at least ``length`` bytes into runs sharing an anchor."""
    num_suffixes = len(block.data) - repeats.length + 1
    if num_suffixes <= 0:
        return np.empty(0, _SEGMENT_DTYPE)
    words = np.ndarray(len(block.data) - 7, "<u8", block.data, strides=1)
    run_starts, run_anchors = [], []
    for batch_start in range(0, num_suffixes, _BATCH_SIZE):
        # Overlap batches by one suffix to detect runs that cross a batch boundary.
        overlap_start = max(batch_start - 1, 0)
        anchors = _compute_anchors(
            words[overlap_start : batch_start + _BATCH_SIZE + repeats.length - 8],
            repeats,
        )
        local_starts = find_run_starts(anchors)[batch_start - overlap_start :]
        run_starts.append(overlap_start + local_starts)
        run_anchors.append(anchors[local_starts])
    run_starts = np.concatenate(run_starts)
    run_anchors = np.concatenate(run_anchors)

    offsets = block.offsets
    start_limits = np.maximum(offsets[:-1], offsets[1:] - repeats.length + 1)
    boundaries = np.sort(np.concatenate([run_starts, offsets, start_limits]))
    # Periodic text can keep the same anchor indefinitely, so also split long runs.
    segments_per_run = -(-np.diff(boundaries) // repeats.reach)
    starts = (
        np.repeat(boundaries[:-1], segments_per_run)
        + concat_ranges(0, segments_per_run) * repeats.reach
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    segments = np.empty(len(starts), _SEGMENT_DTYPE)
    segments["start"], segments["count"] = starts, np.diff(starts, append=offsets[-1])
    segments["doc_id"] = (
        block.documents.field("doc_id").fill_null(MAX_DOC_ID).to_numpy()[doc_indices]
    )
    segments["anchor"] = splitmix64(run_anchors)[
        np.searchsorted(run_starts, starts, "right") - 1
    ]
    return segments[starts < start_limits[doc_indices]]


def _text_mask(counts: np.ndarray, repeats: SubstringDedupConfig) -> np.ndarray:
    """Return a mask of the non-padding bytes in a matrix with one row per segment."""
    return (
        np.arange(1 - repeats.length, repeats.reach, dtype=np.int32) < counts[:, None]
    )


def _build_matches(
    starts: np.ndarray, counts: np.ndarray, source_starts: np.ndarray | int
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["count"], matches["like"] = starts, counts, source_starts
    return matches


def _build_block_messages(
    repeats: SubstringDedupConfig,
    buckets: int,
    block: Block,
    count: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Build a block's shuffle messages. Local matches are routed back via negative bucket IDs."""
    width = repeats.length + repeats.reach - 1
    text_windows = sliding_window_view(
        np.frombuffer(block.data + bytes(width), np.uint8), width
    )
    segments = _split_into_segments(block, repeats)
    anchor_counts = count(segments["anchor"])
    hot_anchors = np.unique(segments["anchor"][anchor_counts >= repeats.hot_count])
    segments, segment_matches = _combined(
        segments[anchor_counts > 1], text_windows, repeats
    )

    is_hot = np.isin(segments["anchor"], hot_anchors)
    bucket_messages = [
        _partition_segments(segments[~is_hot], buckets, text_windows, repeats)
    ]
    suffix_matches = []
    hot_segments = np.sort(segments[is_hot], order="anchor")
    for chunk in split_by_size(hot_segments["count"], _SORT_BATCH_SIZE):
        suffixes, matches = _split_hot_segments(
            hot_segments[chunk], text_windows, repeats
        )
        bucket_messages.append(
            _partition_segments(suffixes, buckets, text_windows, repeats)
        )
        suffix_matches.append(matches.tobytes())

    local_matches = [b"".join(suffix_matches), segment_matches.tobytes()]
    local_messages = pa.table(
        {"bucket": -2 * block.number - np.array([1, 2]), "fields": local_matches}
    )
    messages = pa.concat_tables(
        [*bucket_messages, local_messages], promote_options="default"
    )
    return messages.append_column("block", pa.repeat(block.number, len(messages)))


def _split_hot_segments(
    hot_segments: np.ndarray, text_windows: np.ndarray, repeats: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Explode segments into suffixes, deduplicate with :func:`_combined` and rekey by text hash."""
    suffixes = np.repeat(hot_segments, hot_segments["count"])
    suffixes["start"], suffixes["count"] = (
        concat_ranges(hot_segments["start"], hot_segments["count"]),
        1,
    )
    suffixes, matches = _combined(suffixes, text_windows, repeats)
    prefixes = text_windows[suffixes["start"], : repeats.length]
    suffixes["anchor"] = np.fromiter(map(xxhash.xxh3_64_intdigest, prefixes), np.uint64)
    return suffixes, matches


def _partition_segments(
    segments: np.ndarray,
    buckets: int,
    text_windows: np.ndarray,
    repeats: SubstringDedupConfig,
) -> pa.Table:
    """Partition segments by anchor into one message per non-empty bucket."""
    bucket_ids = (segments["anchor"] % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((segments["start"], bucket_ids))
    segments = segments[order]
    bucket_ids = bucket_ids[order]
    bucket_offsets = np.append(find_run_starts(bucket_ids), len(segments))
    fields = segments[list(_WIRE_DTYPE.names)].astype(_WIRE_DTYPE)
    text = text_windows[segments["start"]][_text_mask(segments["count"], repeats)]
    text_offsets = lengths_to_offsets(segments["count"] + repeats.length - 1)[
        bucket_offsets
    ]
    messages = {
        "bucket": bucket_ids[bucket_offsets[:-1]],
        "stretches": np.diff(bucket_offsets),
        "fields": packed(fields, bucket_offsets),
        "text": packed(text, text_offsets),
    }
    return _transcode_messages(
        pa.table(messages), zstandard.ZstdCompressor(level=1).compress
    )


def _transcode_messages(
    messages: pa.Table, codec: Callable[[bytes], bytes]
) -> pa.Table:
    """Compress or decompress the messages that are large enough to benefit from compression."""
    is_large = pa.array(messages["stretches"].to_numpy() >= _COMPRESSION_THRESHOLD)
    for name in ("fields", "text"):
        column = messages[name].combine_chunks()
        transcoded = pa.array(
            map(codec, column.filter(is_large).to_pylist()), pa.binary()
        )
        column = pc.replace_with_mask(column, is_large, transcoded)
        messages = messages.drop_columns(name).append_column(name, column)
    return messages


def _combined(
    segments: np.ndarray, text_windows: np.ndarray, repeats: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments, returning the earliest occurrences and match records for the rest."""
    segments = segments[np.argsort(segments["doc_id"], kind="stable")]
    texts = text_windows[segments["start"]]
    texts *= _text_mask(segments["count"], repeats)
    dedup_keys = (
        to_byte_strings(texts).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    dedup_keys = dedup_keys * repeats.reach + segments["count"]
    _, first_indices, inverse = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    canonical = segments[first_indices][inverse]
    source_starts = np.where(
        canonical["doc_id"] < segments["doc_id"], _DUPLICATE_MARKER, canonical["start"]
    )
    matches = _build_matches(segments["start"], segments["count"], source_starts)
    return segments[first_indices], matches[source_starts != segments["start"]]


def _find_bucket_duplicates(
    messages: pa.Table, repeats: SubstringDedupConfig
) -> pa.Table:
    """Return one response per message in a bucket, listing its duplicate suffixes."""
    if messages["bucket"][0].as_py() < 0:
        return messages.select(["bucket", "block", "fields"])
    messages = _transcode_messages(messages, zstandard.ZstdDecompressor().decompress)
    fields = unpack_column(messages["fields"], _WIRE_DTYPE)
    message_offsets = lengths_to_offsets(messages["stretches"])
    starts, counts, doc_ids = (fields[name].copy() for name in _WIRE_DTYPE.names)
    texts = np.zeros((len(starts), repeats.length + repeats.reach - 1), np.uint8)
    texts[_text_mask(counts, repeats)] = unpack_column(messages["text"], np.uint8)

    is_duplicate = _find_duplicate_suffixes(texts, counts, doc_ids, repeats)
    segment_indices, offsets = np.nonzero(
        np.diff(is_duplicate, axis=1, prepend=False, append=False)
    )
    segment_indices = segment_indices[::2]
    run_starts = offsets[::2]
    run_ends = offsets[1::2]
    matches = _build_matches(
        starts[segment_indices] + run_starts, run_ends - run_starts, _DUPLICATE_MARKER
    )
    responses = packed(matches, np.searchsorted(segment_indices, message_offsets))
    return messages.select(["bucket", "block"]).append_column("fields", responses)


def _find_duplicate_suffixes(
    texts: np.ndarray,
    counts: np.ndarray,
    doc_ids: np.ndarray,
    repeats: SubstringDedupConfig,
) -> np.ndarray:
    """Return a mask of each segment's suffixes whose LPF is at least ``length`` bytes.

    A suffix's LPF is at least that of the preceding suffix minus one. Each segment's first suffix
    is therefore checked first: if its LPF covers the segment, every suffix in it is a duplicate.
    """
    length = repeats.length
    segment_lengths = counts + length - 1
    is_full_match = (
        longest_previous_factors(texts, segment_lengths, doc_ids, length)
        == segment_lengths
    )
    is_duplicate = is_full_match[:, None] & (np.arange(repeats.reach) < counts[:, None])

    suffixes = sliding_window_view(texts, length, axis=1)
    for group in _group_by_shared_anchor(
        texts, np.flatnonzero(~is_full_match), counts, repeats
    ):
        segment_indices = np.repeat(group, counts[group])
        offsets = concat_ranges(0, counts[group])
        factors = longest_previous_factors(
            suffixes[segment_indices, offsets],
            np.full(len(offsets), length),
            doc_ids[segment_indices],
            length,
        )
        is_duplicate[segment_indices, offsets] = factors >= length
    return is_duplicate


def _group_by_shared_anchor(
    texts: np.ndarray,
    segment_indices: np.ndarray,
    counts: np.ndarray,
    repeats: SubstringDedupConfig,
) -> list[np.ndarray]:
    """Batch the given segments that share an anchor, never splitting an anchor across batches."""
    words = np.ndarray(
        (repeats.length - 7, len(texts)), "<u8", texts, strides=texts.strides[::-1]
    )
    batches = np.array_split(
        segment_indices, 1 + len(segment_indices) * repeats.length // _BATCH_SIZE
    )
    anchors = np.concatenate(
        [_compute_anchors(words[:, batch], repeats)[0] for batch in batches]
    )
    _, anchor_counts = np.unique(anchors, return_counts=True)
    candidates = segment_indices[np.argsort(anchors)][
        np.repeat(anchor_counts > 1, anchor_counts)
    ]
    anchor_offsets = lengths_to_offsets(anchor_counts[anchor_counts > 1])
    suffix_counts = np.diff(lengths_to_offsets(counts[candidates])[anchor_offsets])
    split_points = [
        anchor_offsets[chunk.start]
        for chunk in split_by_size(suffix_counts, _SORT_BATCH_SIZE)
    ]
    return np.split(candidates, split_points)[1:]


def _remove_duplicate_spans(length: int, block: Block, answers: pa.Table) -> pa.Table:
    """Remove duplicate spans from a block's documents.

    Matches from the buckets are applied first, because the block's local matches depend on them.
    """
    offsets = block.offsets
    is_duplicate = np.zeros(len(block.data), bool)
    answers = answers.sort_by([("bucket", "descending")])
    for run in iter_run_slices(np.minimum(answers["bucket"].to_numpy(), 0)):
        matches = unpack_column(answers["fields"][run], _MATCH_DTYPE)
        for batch in np.array_split(matches, 1 + len(matches) // _BATCH_SIZE):
            duplicates = batch[batch["like"] == _DUPLICATE_MARKER]
            references = batch[batch["like"] != _DUPLICATE_MARKER]
            is_duplicate[concat_ranges(duplicates["start"], duplicates["count"])] = True
            source_flags = is_duplicate[
                concat_ranges(references["like"], references["count"])
            ]
            is_duplicate[concat_ranges(references["start"], references["count"])] = (
                source_flags
            )

    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = boundaries[::2]
    ends = boundaries[1::2] + length - 1
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    doc_indices = doc_indices[is_span_start]

    span_offsets = np.searchsorted(doc_indices, np.arange(len(offsets)))
    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    retained_ranges = zip(
        [0, *ends.tolist()], [*starts.tolist(), len(block.data)], strict=True
    )
    retained_bytes = np.frombuffer(
        b"".join(block.data[start:end] for start, end in retained_ranges), np.uint8
    )
    span_bounds = [starts - offsets[doc_indices], ends - offsets[doc_indices]]
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(cumulative_removed),
            "spans": listed(
                pa.StructArray.from_arrays(span_bounds, ["start", "end"]), span_offsets
            ),
            "kept": packed(retained_bytes, offsets - cumulative_removed),
        }
    )
