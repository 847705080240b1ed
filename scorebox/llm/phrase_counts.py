"""Exact per-language counts of the phrases that extend a given set of phrases by one word.

The corpus is tokenized once and stored as dictionary-encoded *blocks*: the vocabulary of a batch of
texts in one language, plus a token ID for each occurrence. In each pass, every block computes
partial phrase counts and hash-partitions them into one packed row per bucket. Buckets then sum the
counts by exact phrase bytes. A language's bucket count is proportional to its size, and a block
emits each phrase once, however frequent it is. Buckets aggregate incrementally, so their memory use
does not grow with the number of input rows.

A Bloom filter of bounded size tells the blocks which phrases to extend. A false positive passes the
filter at every occurrence, so all counts remain exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm import arrays
from scorebox.llm.documents import unicode_text
from scorebox.llm.staging import Stage, default_setting

UNKNOWN_LANGUAGE = "und"

# Characters that end a text segment. Phrases never span segments.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_BREAK = b"."
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS + b"\t", _SEGMENT_BREAK * len(_SEGMENT_DELIMITERS) + b" "
).lower()
_SPARK_HASH_SEED = 42
_ROTATION_BITS = 13
_BLOOM_BIT_SHIFTS = (58, 52, 46)
_COUNTS_SCHEMA = "lang string, phrase string, a long"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Parallel arrays of phrases and their counts.
_PhraseCounts = tuple[pa.Array, np.ndarray]


@dataclass(frozen=True)
class CountingConfig:
    """Size limits that bound memory use without affecting results.

    A block holds about ``block_bytes`` of text, and one bucket is allocated per ``bucket_words``
    tokens. The Bloom filter has at most ``filter_rows`` rows of 64 bits.
    """

    block_bytes: int = 2 << 20
    bucket_words: int = 1 << 20
    filter_rows: int = 1 << 20


@dataclass(frozen=True)
class WordBlocks:
    """A tokenized corpus stored as blocks. ``languages`` has the word count ``n`` per ``lang``."""

    languages: DataFrame
    _blocks: DataFrame
    _counting: CountingConfig
    _stage: Stage

    @classmethod
    def of(cls, docs: DataFrame, config: CountingConfig, stage: Stage) -> WordBlocks:
        """Tokenize the ``text`` column into blocks, grouped by ``lang``."""
        lang = F.coalesce(
            F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
        )
        texts = docs.select(
            lang.alias("lang"), unicode_text().cast("binary").alias("text")
        )
        schema = "lang string, n long, words binary, numbers binary"
        blocks = stage(texts.mapInArrow(partial(_blocks, config.block_bytes), schema))
        languages = stage(blocks.groupBy("lang").agg(F.sum("n").alias("n")))
        buckets = F.ceil(F.col("n") / config.bucket_words).alias("buckets")
        blocks = blocks.join(languages.select("lang", buckets), "lang")
        return cls(languages, blocks, config, stage)

    def words(self, least_count: int) -> DataFrame:
        """Return (lang, phrase, a) for each word whose count ``a`` is at least ``least_count``."""
        return self._summed(None, [], least_count)

    def extensions(self, phrases: DataFrame, least_count: int) -> DataFrame:
        """Like :meth:`words`, for phrases that add one word before or after any of ``phrases``.

        Bloom filter false positives may add other phrases to the result.
        """
        num_phrases, sizes = phrases.agg(
            F.count("*"), F.collect_set(count_words("phrase"))
        ).first()
        bloom = _build_bloom_filter(
            phrases, min(self._counting.filter_rows, num_phrases + 1)
        )
        bloom_broadcast = phrases.sparkSession.sparkContext.broadcast(bloom)
        try:
            return self._summed(bloom_broadcast, sizes, least_count)
        finally:
            bloom_broadcast.unpersist()

    def _summed(
        self, bloom: Broadcast | None, sizes: list[int], least_count: int
    ) -> DataFrame:
        schema = "lang string, bucket long, phrases binary, counts binary"
        partial_counts = self._blocks.mapInArrow(
            partial(_emit_partial_counts, bloom, sizes), schema
        )

        def aggregate_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _aggregate_frequent_phrases(batches, least_count)

        # Workers process one block at a time, so larger batches would only use more memory.
        batch_bytes = str(self._counting.block_bytes)
        with default_setting(
            partial_counts.sparkSession, _ARROW_BATCH_BYTES_CONF, batch_bytes
        ):
            return self._stage(
                partial_counts.groupBy("lang", "bucket").applyInArrow(
                    aggregate_bucket, _COUNTS_SCHEMA
                )
            )


def count_words(phrase_col: str) -> Column:
    """Return the number of words in each phrase of the named column."""
    return F.size(F.split(phrase_col, " "))


def _blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into dictionary-encoded, single-language blocks.

    A break token separates segments and texts. It also starts each block, so its token ID is 0.
    """
    padded_break = b" " + _SEGMENT_BREAK + b" "
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        sizes = pc.binary_length(batch["text"]).to_numpy()
        order = np.argsort(lang_ids)
        for lang_slice in arrays.iter_run_slices(lang_ids[order]):
            rows = order[lang_slice]
            for chunk in arrays.split_by_size(sizes[rows], block_bytes):
                block_docs = batch.take(rows[chunk])
                text = _SEGMENT_BREAK.join(
                    [b"", *block_docs["text"].to_pylist()]
                ).translate(_NORMALIZATION_TABLE)
                padded_text = pa.array(
                    [text.replace(_SEGMENT_BREAK, padded_break).strip()]
                ).view(pa.string())
                encoded = (
                    pc.ascii_split_whitespace(padded_text).flatten().dictionary_encode()
                )
                token_ids = encoded.indices.to_numpy()
                if num_words := np.count_nonzero(token_ids):
                    yield pa.record_batch(
                        {
                            "lang": block_docs["lang"][:1],
                            "n": [num_words],
                            "words": _join_lines(
                                encoded.dictionary, [0, len(encoded.dictionary)]
                            ),
                            "numbers": [token_ids.tobytes()],
                        }
                    )


def _join_lines(strings: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    """Join the strings between consecutive offsets into newline-delimited binary values."""
    return pc.binary_join(arrays.listed(strings.view(pa.binary()), offsets), b"\n")


def _build_bloom_filter(phrases: DataFrame, num_rows: int) -> np.ndarray:
    """Build a Bloom filter of the phrases. Hashing must match :func:`_emit_partial_counts`."""

    def update_hash(acc: Column, word: Column) -> Column:
        rotated = F.shiftleft(acc, _ROTATION_BITS) + F.shiftrightunsigned(
            acc, 64 - _ROTATION_BITS
        )
        return rotated.bitwiseXOR(F.xxhash64("lang", word))

    key = F.aggregate(F.split("phrase", " "), F.lit(0).cast("long"), update_hash)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BLOOM_BIT_SHIFTS
    )
    nonzero_rows = (
        phrases.select(key.alias("key"))
        .groupBy(F.expr(f"(key & {2**32 - 1}) % {num_rows} AS row"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_rows, np.int64)
    bloom[nonzero_rows["row"].to_numpy()] = nonzero_rows["bits"].to_numpy()
    return bloom.view(np.uint64)


def _bloom_might_contain(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    rows = bloom[keys.astype(np.uint32) % len(bloom)]
    return np.all(
        [rows >> (keys >> shift & 63) & 1 == 1 for shift in _BLOOM_BIT_SHIFTS], axis=0
    )


def _emit_partial_counts(
    bloom: Broadcast | None, sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each block's words or, with a filter, the extensions of phrases of the given sizes."""
    for block in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        lang = block["lang"][0]
        buckets = block["buckets"][0].as_py()
        words = pc.split_pattern(block["words"], b"\n").flatten()
        token_ids = np.frombuffer(block["numbers"][0].as_buffer(), np.int32)
        seed = xxhash.xxh64_intdigest(lang.as_buffer(), _SPARK_HASH_SEED)
        vocabulary = block["words"][0].as_py().split(b"\n")
        hashes = np.array(
            [xxhash.xxh64_intdigest(word, seed) for word in vocabulary], np.uint64
        )
        partition_counts = partial(_partition_by_bucket, lang, buckets, words, hashes)
        if bloom is None:
            yield partition_counts(
                [np.arange(1, len(words))], np.bincount(token_ids)[1:]
            )

        # keys[i] and within_segment[i] describe the phrase of the current size starting at token i.
        keys = hashes[token_ids]
        within_segment = token_ids > 0
        for size in range(1, max(sizes, default=0) + 1):
            within_segment = within_segment[:-1] & within_segment[1:]
            if size in sizes:
                is_candidate = _bloom_might_contain(keys, bloom.value)
                if len(
                    starts := np.flatnonzero(
                        within_segment & (is_candidate[:-1] | is_candidate[1:])
                    )
                ):
                    yield partition_counts(
                        *_count_distinct_rows(
                            [token_ids[starts + offset] for offset in range(size + 1)]
                        )
                    )
            keys = _rotate_left(keys[:-1]) ^ hashes[token_ids[size:]]


def _rotate_left(keys: np.ndarray) -> np.ndarray:
    return keys << _ROTATION_BITS | keys >> 64 - _ROTATION_BITS


def _count_distinct_rows(
    columns: list[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows of the token ID columns and the count of each."""
    names = list(map(str, range(len(columns))))
    grouped = pa.table(columns, names).group_by(names, use_threads=False)
    grouped = grouped.aggregate([([], "count_all")])
    return [grouped[name].to_numpy() for name in names], grouped["count_all"].to_numpy()


def _partition_by_bucket(
    lang: pa.Scalar,
    buckets: int,
    words: pa.Array,
    hashes: np.ndarray,
    columns: list[np.ndarray],
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Hash-partition the decoded phrases and their counts into one packed row per bucket."""
    keys = np.zeros(len(counts), np.uint64)
    for column in columns:
        keys = _rotate_left(keys) ^ hashes[column]
    bucket_ids = (keys % buckets).astype(np.int64)
    order = np.argsort(bucket_ids)
    bucket_starts = arrays.find_run_starts(bucket_ids[order])
    offsets = np.append(bucket_starts, len(order))
    phrases = pc.binary_join_element_wise(
        *[words.take(column[order]) for column in columns], b" "
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(bucket_starts)),
            "bucket": bucket_ids[order][bucket_starts],
            "phrases": _join_lines(phrases, offsets),
            "counts": arrays.packed(counts[order].astype(np.uint32), offsets),
        }
    )


def _aggregate_frequent_phrases(
    batches: Iterator[pa.RecordBatch], least_count: int
) -> pa.RecordBatch:
    """Sum a bucket's partial counts and keep phrases that occur at least ``least_count`` times.

    Pending entries are merged only once they outnumber the merged ones, keeping the work linear.
    """
    buffered, num_distinct, num_pending = [], 0, 0
    for batch in batches:
        if num_pending > num_distinct:
            buffered = [_sum_counts(buffered)]
            num_distinct, num_pending = len(buffered[0][0]), 0
        lang = batch["lang"][0]
        phrases = pc.split_pattern(batch["phrases"], b"\n").flatten()
        buffered.append((phrases, arrays.unpack_column(batch["counts"], np.uint32)))
        num_pending += len(phrases)
    phrases, totals = _sum_counts(buffered)
    frequent_indices = np.flatnonzero(totals >= least_count)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(frequent_indices)),
            "phrase": phrases.take(frequent_indices).cast(pa.string()),
            "a": totals[frequent_indices],
        }
    )


def _sum_counts(partial_counts: list[_PhraseCounts]) -> _PhraseCounts:
    phrases, counts = zip(*partial_counts)
    encoded_chunks = pa.chunked_array(phrases).dictionary_encode().chunks
    totals = np.zeros(len(encoded_chunks[-1].dictionary), np.int64)
    for chunk, chunk_counts in zip(encoded_chunks, counts, strict=True):
        np.add.at(totals, chunk.indices.to_numpy(), chunk_counts.astype(np.int64))
    return encoded_chunks[-1].dictionary, totals
