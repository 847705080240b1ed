"""Corpus-wide fingerprint counts, for operators that fingerprint every few bytes of text.

One Spark row per fingerprint would shuffle many times the size of the corpus. Instead, documents
are stored in blocks of a few megabytes. Each block pre-aggregates its fingerprints and emits one
packed row per hash bucket; each bucket sums the counts and returns one packed row per block. A
block emits each distinct fingerprint only once, so frequent fingerprints do not skew the buckets.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import (
    lengths_to_offsets,
    packed,
    split_by_size,
    release_memory,
    release_memory_and_return,
    find_run_starts,
    unpack_column,
)
from scorebox.llm.documents import DOC_KEY, select_keyed_text
from scorebox.llm.staging import Stage

BLOCK_BYTES = 4 << 20
MAX_COUNT = 2**16 - 1

_BLOCK_SCHEMA = (
    "documents array<struct<doc_id: long, text_hash: long, n_bytes: long>>, data binary"
)
_COUNTS_SCHEMA = "bucket long, block long, counts binary"


@dataclass(frozen=True)
class Block:
    """A concatenation of whole documents. ``documents`` holds the key and ``n_bytes`` of each."""

    number: int
    documents: pa.StructArray
    data: bytes

    @classmethod
    def of(cls, row: pa.Table | pa.RecordBatch) -> Block:
        """Deserialize a block from its stored row, decompressing the data."""
        data = zstandard.decompress(row["data"][0].as_py())
        return cls(row["block"][0].as_py(), row["documents"][0].values, data)

    @property
    def offsets(self) -> np.ndarray:
        """The byte offset of each document, followed by the end offset of the last one."""
        return lengths_to_offsets(self.documents.field("n_bytes").to_numpy())

    def texts(self) -> list[bytes]:
        """Return each document's UTF-8 bytes."""
        return [
            self.data[start:end]
            for start, end in itertools.pairwise(self.offsets.tolist())
        ]


@dataclass(frozen=True)
class Blocks:
    """A corpus stored in blocks, with a hash bucket count sized for the corpus and the cluster."""

    rows: DataFrame
    buckets: int

    @classmethod
    def of(
        cls, docs: DataFrame, stage: Stage, block_bytes: int = BLOCK_BYTES
    ) -> Blocks:
        """Split the documents into blocks, staging them so that every pass sees the same blocks."""
        blocks_df = stage(
            select_keyed_text(docs)
            .mapInArrow(partial(_split_into_blocks, block_bytes), _BLOCK_SCHEMA)
            .withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes = (
            blocks_df.select(F.inline("documents")).agg(F.sum("n_bytes")).first()[0]
            or 0
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(blocks_df, max(num_partitions, total_bytes // (2 * block_bytes)))

    def with_messages(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with ``messages`` on ``block`` and apply ``func`` to each group."""
        cogrouped = self.rows.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda row, block_messages: release_memory_and_return(
                func(Block.of(row), block_messages)
            ),
            schema,
        )

    def with_counts(
        self,
        fingerprints: Callable[[Block], np.ndarray],
        func: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count every block's 64-bit fingerprints, then apply ``func(block, count)`` to each block.

        ``count(fingerprints(block))`` returns each fingerprint's corpus-wide count, capped at
        ``MAX_COUNT``. Only 32 bits are compared within a bucket, so hash collisions occasionally
        inflate a count. Counts are never too low and are consistent across blocks.
        """
        buckets = self.buckets
        totals_df = (
            self.rows.mapInArrow(
                partial(_partition_fingerprints, fingerprints, buckets),
                f"{_COUNTS_SCHEMA}, tags binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: release_memory_and_return(_sum_bucket_counts(bucket)),
                _COUNTS_SCHEMA,
            )
        )
        return self.with_messages(
            totals_df,
            lambda block, answers: func(
                block, partial(_look_up_counts, answers, buckets)
            ),
            schema,
        )


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_with_sizes = batch.append_column(
            "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
        )
        for chunk in split_by_size(batch_with_sizes["n_bytes"].to_numpy(), block_bytes):
            rows = batch_with_sizes[chunk]
            documents = rows.select([*DOC_KEY, "n_bytes"]).to_struct_array()
            data = b"".join(rows["text"].cast(pa.binary()).to_pylist())
            yield pa.record_batch(
                {
                    "documents": pa.ListArray.from_arrays([0, len(rows)], documents),
                    "data": [zstandard.compress(data)],
                }
            )
        release_memory()


def _compute_bucket_addresses(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each fingerprint's bucket into the upper 32 bits and its tag into the lower 32 bits."""
    shift = np.uint64(32)
    return ((fingerprints % np.uint64(buckets)) << shift | fingerprints >> shift).view(
        np.int64
    )


def _clip_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, MAX_COUNT).astype(np.uint16)


def _partition_fingerprints(
    fingerprints: Callable[[Block], np.ndarray],
    buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            block = Block.of(batch.slice(row_index, 1))
            addresses = _compute_bucket_addresses(fingerprints(block), buckets)
            addresses, counts = np.unique(addresses, return_counts=True)
            starts = find_run_starts(addresses >> 32)
            offsets = np.append(starts, len(addresses))
            yield pa.record_batch(
                {
                    "bucket": addresses[starts] >> 32,
                    "block": np.full(len(starts), block.number),
                    "counts": packed(_clip_counts(counts), offsets),
                    "tags": packed(addresses.astype(np.uint32), offsets),
                }
            )
        release_memory()


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        unpack_column(bucket["tags"], np.uint32), return_inverse=True
    )
    totals = _clip_counts(
        np.bincount(inverse, unpack_column(bucket["counts"], np.uint16))
    )[inverse]
    offsets = lengths_to_offsets(
        pc.binary_length(bucket["counts"]).to_numpy() // totals.itemsize
    )
    return bucket.select(["bucket", "block"]).append_column(
        "counts", packed(totals, offsets)
    )


def _look_up_counts(
    answers: pa.Table, buckets: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Look up the corpus-wide count of each fingerprint.

    Relies on each bucket returning counts in input order, which is sorted by address.
    """
    _, inverse = np.unique(
        _compute_bucket_addresses(fingerprints, buckets), return_inverse=True
    )
    return unpack_column(answers.sort_by("bucket")["counts"], np.uint16)[inverse]
