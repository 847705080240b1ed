"""Filter a large table by a key set of any size.

Spark picks broadcast joins by Parquet file size, but a key takes about 100 times as much space in a
hash table as in Parquet. This module broadcasts only data whose size is counted or bounded.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.functions.sql_text import quoted
from scorebox.operators.relational import null_safe_join

_MOST_BROADCAST_VALUES = 1_000_000
_BITS_PER_KEY = 10
_DEFAULT_EXPECTED_KEYS = 7_000_000
# The driver allocates objects for every broadcast row, so each row packs a page of 64-bit words.
_PAGE_WORDS = 64
# Keeps the Bloom filter just under 32 MiB.
_MAX_PAGES = 59_000
_HASH_COLUMN = "_sieve_code"
_SLOT = f"{_HASH_COLUMN} & {(1 << 32) - 1}"
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright({_HASH_COLUMN}, {shift}) & 63))"
    for shift in (32, 40, 48, 56)
)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, expected_keys: int = _DEFAULT_EXPECTED_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` and rows that definitely do not.

    ``df`` is not shuffled. The Bloom filter uses ten bits per expected key, for a false positive
    rate of about 2%. Its capacity is capped at 24 million keys, beyond which that rate rises.
    """
    num_pages = min(expected_keys * _BITS_PER_KEY // (64 * _PAGE_WORDS) + 1, _MAX_PAGES)
    page = f"(({_SLOT}) DIV {_PAGE_WORDS}) % {num_pages}"
    offset = f"int(({_SLOT}) % {_PAGE_WORDS})"
    hash_cols = [
        quoted(name)
        for name, _ in sorted(_hashable_columns(df) & _hashable_columns(keys))
    ]
    key_hash = F.xxhash64(F.lit(0), *hash_cols).alias(_HASH_COLUMN)
    masks_df = (
        keys.select(key_hash)
        .selectExpr(page, offset, _MASK)
        .toDF("_sieve_slot", "place", "mask")
    )
    bloom_df = F.broadcast(_build_bitmap_pages(masks_df))
    might_contain = F.expr(
        f"{page} = _sieve_slot AND (({_MASK}) & ~_sieve_words[{offset}]) = 0"
    )
    hashed_df = df.select("*", key_hash)
    return tuple(
        hashed_df.join(bloom_df, might_contain, how).drop(_HASH_COLUMN)
        for how in ("left_semi", "left_anti")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a count and assumes narrow rows."""
    return df.count() * len(df.columns) <= _MOST_BROADCAST_VALUES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a join's right side: broadcast if :func:`is_broadcastable`, otherwise sort-merge."""
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys``, joining on all columns of ``keys``."""
    if is_broadcastable(keys):
        return null_safe_join(df, F.broadcast(keys), keys.columns, "left_semi")
    candidates_df, _ = split_by_bloom_filter(df, keys, keys.count())
    return null_safe_join(candidates_df, keys.hint("merge"), keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows :func:`semi_join` excludes. Reads ``df`` twice if ``keys`` is large."""
    if is_broadcastable(keys):
        return null_safe_join(df, F.broadcast(keys), keys.columns, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys, keys.count())
    return unmatched_df.union(
        null_safe_join(candidates_df, keys.hint("merge"), keys.columns, "left_anti")
    )


def _build_bitmap_pages(masks_df: DataFrame) -> DataFrame:
    """OR the bit masks into words, and collect the words into one array per non-empty page."""
    words_df = masks_df.groupBy("_sieve_slot", "place").agg(
        F.bit_or("mask").alias("word")
    )
    words_by_offset = F.map_from_entries(
        F.collect_list(F.struct("place", "word"))
    ).alias("words")
    dense_array = f"transform(sequence(0, {_PAGE_WORDS - 1}), place -> coalesce(words[place], 0L))"
    pages_df = words_df.groupBy("_sieve_slot").agg(words_by_offset)
    return pages_df.selectExpr("_sieve_slot", f"{dense_array} AS _sieve_words")


def _hashable_columns(df: DataFrame) -> set[tuple[str, str]]:
    """Return the (name, type) of each column in which equal values have equal hashes."""
    return {
        (name, dtype)
        for (name, dtype), field in zip(df.dtypes, df.schema, strict=True)
        if not re.search(r"collate|map<|variant|\bchar\(", f"{dtype} {field.metadata}")
    }
