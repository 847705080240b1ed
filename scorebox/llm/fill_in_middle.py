"""Apply the fill-in-the-middle (FIM) transformation to documents (Bavarian et al., 2022).

Each text is split at two random positions, measured in *units*: code points, words or lines. To
locate them, a rolling hash divides the text's bytes into content-defined chunks, so that a shared
passage yields the same chunks regardless of its offset. Each worker keeps a bounded cache of the
unit boundaries in each chunk, and a cache hit requires an exact byte match. A cumulative sum of
the boundary counts gives the text's unit count and the chunk containing each split point; only
that chunk's boundaries are then scanned.
"""

import bisect
import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import (
    lengths_to_offsets,
    cache_per_worker,
    splitmix64,
    small_batches,
)
from scorebox.llm.documents import unicode_text

PLAIN, PSM, SPM = "plain", "psm", "spm"
_PARTS = ("prefix", "middle", "suffix")
_PART_ORDER = {PSM: ("prefix", "suffix", "middle"), SPM: ("suffix", "prefix", "middle")}

_WINDOW_BYTES = 16
_MEAN_CHUNK_BYTES = 512
_MAX_CHUNK_BYTES = 4096
_CHUNK_CACHE_SIZE = 1 << 14


def _is_whitespace(byte: np.ndarray | int) -> np.ndarray | bool:
    return (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))


# Each predicate tests for a unit boundary between two bytes. Words include trailing whitespace.
_BOUNDARY_PREDICATES: dict[str, Callable] = {
    "code points": lambda prev_byte, next_byte: next_byte & 0xC0 != 0x80,
    "words": lambda prev_byte, next_byte: _is_whitespace(prev_byte)
    > _is_whitespace(next_byte),
    "lines": lambda prev_byte, next_byte: prev_byte == 0x0A,
}


@dataclass(frozen=True)
class FillInMiddleConfig:
    """Settings for the fill-in-the-middle transformation.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use suffix-first order.
    ``markers`` are the sentinels inserted before the prefix, middle and suffix.
    """

    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    units: str = "code points"
    markers: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.units not in _BOUNDARY_PREDICATES:
            raise ValueError(
                f"Units must be one of: {', '.join(_BOUNDARY_PREDICATES)}."
            )
        is_nested = any(
            inner in outer for inner, outer in itertools.permutations(self.markers, 2)
        )
        suffixes = tuple(
            marker[i:] for marker in self.markers for i in range(1, len(marker))
        )
        if is_nested or any(marker.startswith(suffixes) for marker in self.markers):
            raise ValueError(
                "Markers must not overlap, or texts could not be restored."
            )


def fill_in_middle(
    docs: DataFrame, config: FillInMiddleConfig = FillInMiddleConfig()
) -> DataFrame:
    """Build a fill-in-the-middle training example from each document.

    Returns doc_id, the unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output`` for each input row.

    The random values h1 to h4 are the first four 32-bit words of the SHA-256 of ``seed:doc_id``.
    The text is split after h1 and h2 units, modulo n + 1; h3 decides whether it is transformed,
    and h4 selects the format. 'psm' is prefix, suffix, middle, each preceded by its marker, and
    'spm' is suffix, prefix, middle. Text that is null, empty or contains a marker stays 'plain'.
    The prefix and middle lengths are in code points, and are null for 'plain' rows.

    A null id is hashed as an empty string, duplicate ids get the same random values, and invalid
    UTF-8 bytes are treated as U+FFFD. Empty input returns no rows. Each text, however long, is
    processed by one task, which needs about twenty times its size in memory. There is no shuffle.
    """
    text = F.col("text")
    digest = F.sha2(F.concat_ws("", F.lit(f"{config.seed}:"), "doc_id"), 256)
    h1, h2, h3, h4 = [
        F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    has_marker = F.array_contains(F.array(*map(text.contains, config.markers)), True)
    form = (
        F.when((text == "") | has_marker | (h3 % 100 >= config.percent), PLAIN)
        .when(h4 % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    texts = docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))
    inputs = texts.select(
        "doc_id", form.alias("form"), "text", F.array(h1, h2).alias("draws")
    )

    get_splitter = cache_per_worker(docs.sparkSession, config.units, TextSplitter)
    parts = inputs.mapInArrow(
        lambda batches: map(get_splitter().cut, small_batches(batches)),
        "doc_id long, form string, n long, prefix string, middle string, suffix string",
    )
    markers = dict(zip(_PARTS, config.markers, strict=True))
    output = F.concat(*_PARTS)
    for name, order in _PART_ORDER.items():
        marked_parts = [F.concat(F.lit(markers[part]), part) for part in order]
        output = F.when(F.col("form") == name, F.concat(*marked_parts)).otherwise(
            output
        )
    lengths = [
        F.when(F.col("form") != PLAIN, F.length(part))
        .cast("long")
        .alias(f"{part}_chars")
        for part in ("prefix", "middle")
    ]
    return parts.select("doc_id", "n", "form", *lengths, output.alias("output"))


def restore_text(config: FillInMiddleConfig = FillInMiddleConfig()) -> Column:
    """Reconstruct the original text using only the ``output`` and ``form`` columns."""
    markers = dict(zip(_PARTS, config.markers, strict=True))
    text = F.col("output")
    for name, order in _PART_ORDER.items():
        parts = {part: F.substring_index("output", markers[part], -1) for part in order}
        for part, next_part in itertools.pairwise(order):
            parts[part] = F.substring_index(parts[part], markers[next_part], 1)
        text = F.when(
            F.col("form") == name, F.concat(*map(parts.get, _PARTS))
        ).otherwise(text)
    return text


def find_chunk_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return each chunk's start offset in the concatenated texts, plus the final end offset.

    A chunk ends where the gear hash of the last 16 bytes is below a threshold. Periodic text can
    match everywhere or nowhere, so a candidate too close to the previous one is skipped and
    oversized chunks are split.
    """
    gear_table = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
    hashes = gear_table[np.frombuffer(data, np.uint8)]
    span = 1
    while span < _WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    match_offsets = np.flatnonzero(hashes < (1 << 16) // _MEAN_CHUNK_BYTES) + 1
    candidates = np.union1d(match_offsets, text_offsets)
    offsets = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _WINDOW_BYTES], text_offsets
    )
    forced_splits = [
        np.arange(offsets[chunk_idx], offsets[chunk_idx + 1], _MAX_CHUNK_BYTES)
        for chunk_idx in np.flatnonzero(np.diff(offsets) > _MAX_CHUNK_BYTES)
    ]
    return np.unique(np.concatenate([offsets, *forced_splits]))


class _ChunkSummary(NamedTuple):
    """The number of unit boundaries inside a chunk and a bitmap of their positions."""

    boundaries: int
    bits: np.ndarray


class TextSplitter:
    """Splits texts at given unit offsets. ``summary_of`` is an LRU cache of chunk summaries."""

    def __init__(self, units: str) -> None:
        self._is_boundary = _BOUNDARY_PREDICATES[units]
        self.summary_of = lru_cache(_CHUNK_CACHE_SIZE)(self._summarise)

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replace ``text`` and ``draws`` with the unit count, prefix, middle and suffix."""
        texts = batch["text"].cast(pa.binary()).to_pylist()
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        chunk_offsets = find_chunk_boundaries(data, text_offsets)
        chunks = [
            data[start:end] for start, end in itertools.pairwise(chunk_offsets.tolist())
        ]
        spans = itertools.pairwise(
            np.searchsorted(chunk_offsets, text_offsets).tolist()
        )
        unit_counts, parts = [], []
        for text, (start, end), draws in zip(
            texts, spans, batch["draws"].to_pylist(), strict=True
        ):
            n_units, (middle_start, middle_end) = self._located(
                chunks[start:end], draws
            )
            unit_counts.append(n_units)
            parts.append(
                (text[:middle_start], text[middle_start:middle_end], text[middle_end:])
            )
        batch = batch.drop_columns(["text", "draws"]).append_column(
            "n", pa.array(unit_counts)
        )
        for name, column in zip(_PARTS, zip(*parts), strict=True):
            batch = batch.append_column(
                name, pa.array(column, pa.binary()).view(pa.string())
            )
        return batch

    def _summarise(self, chunk: bytes) -> _ChunkSummary:
        data = np.frombuffer(chunk, np.uint8)
        boundary_mask = self._is_boundary(data[:-1], data[1:])
        return _ChunkSummary(
            int(np.count_nonzero(boundary_mask)), np.packbits(boundary_mask)
        )

    def _located(self, chunks: list[bytes], draws: list[int]) -> tuple[int, list[int]]:
        """Return a text's unit count and the sorted byte offsets of its split points."""
        summaries = list(map(self.summary_of, chunks))
        end_flags = [
            self._is_boundary(a[-1], b[0]) for a, b in itertools.pairwise(chunks)
        ] + [True]
        unit_counts = [
            summary.boundaries + flag for summary, flag in zip(summaries, end_flags)
        ]
        cumulative = [0, *itertools.accumulate(unit_counts)]

        def to_byte_offset(n_units: int) -> int:
            if n_units == 0:
                return 0
            chunk_idx = bisect.bisect_left(cumulative, n_units) - 1
            inner_offsets = np.flatnonzero(np.unpackbits(summaries[chunk_idx].bits)) + 1
            ends = np.append(inner_offsets, len(chunks[chunk_idx]))
            return (
                sum(map(len, chunks[:chunk_idx]))
                + ends[n_units - cumulative[chunk_idx] - 1]
            )

        return cumulative[-1], sorted(
            to_byte_offset(draw % (cumulative[-1] + 1)) for draw in draws
        )
