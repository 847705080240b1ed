"""Set difference and duplicate detection on keys, using bitmaps to reduce shuffle size.

Keys that differ only in the low bits of their trailing integer columns share a 64-bit word, one bit
per key. Words are aggregated before the shuffle, so eight overs of balls are shuffled as one row.
Results are exact for any keys; sparse keys just take one word each. Comparisons are null-safe.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from scorebox.functions.sql_text import quoted
from scorebox.keys import BALL_KEY
from scorebox.operators.lookups import split_by_bloom_filter

_BIT_OFFSET_WIDTH = 6
_KEY_COUNT_COLUMN = "_copies_of_key"


def find_missing_keys(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    """Return the distinct keys missing from ``other_keys``. Columns are matched by position."""
    tagged_df = keys.select("*", F.lit(True)).union(
        other_keys.select("*", F.lit(False))
    )
    missing_bits = F.expr("bit_or(IF(own, bit, 0)) & ~bit_or(IF(own, 0, bit)) AS word")
    return _unpack_keys(
        _by_word(tagged_df, keys.schema, "own").agg(missing_bits), keys.schema
    )


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that occur more than once. The input is read twice if it has duplicates."""
    candidates_df, _ = split_by_bloom_filter(keys, _find_candidate_duplicate_keys(keys))
    counts_df = candidates_df.groupBy(*map(quoted, keys.columns)).agg(
        F.count("*").alias(_KEY_COUNT_COLUMN)
    )
    return counts_df.where(F.col(_KEY_COUNT_COLUMN) > 1).drop(_KEY_COUNT_COLUMN)


def split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose ball key is known to be unique."""
    if not set(BALL_KEY) <= set(df.columns):
        return df, df.limit(0)
    return split_by_bloom_filter(
        df, _find_candidate_duplicate_keys(df.select(*BALL_KEY))
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct()``, but shuffle and reorder only the possible duplicates.

    The input is read three times, so pass a materialized table.
    """
    candidates_df, unique_df = split_duplicate_candidates(df)
    return unique_df.union(candidates_df.distinct())


def _find_candidate_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return keys that occur twice, plus all keys in any word where a key occurs more often."""
    words_df = _by_word(keys, keys.schema).agg(
        F.expr("bit_or(bit) AS seen"),
        F.expr("bit_or(bit) & ~bit_xor(bit) AS even"),
        F.expr("count(*) AS total"),
    )
    candidate_bits = F.expr("IF(total = bit_count(seen) + bit_count(even), even, seen)")
    return _unpack_keys(words_df.withColumn("word", candidate_bits), keys.schema)


def _bit_layout(schema: StructType) -> tuple[dict[str, int], int]:
    """Return each packed column's offset within the bit index, and the low bits used per column."""
    columns = [(f"key{i}", field.dataType) for i, field in enumerate(schema)]
    packed = list(
        takewhile(lambda col: isinstance(col[1], IntegralType), reversed(columns[-2:]))
    )
    width = _BIT_OFFSET_WIDTH // len(packed) if packed else 0
    return {name: i * width for i, (name, _) in enumerate(packed)}, width


def _by_word(df: DataFrame, schema: StructType, *extra_cols: str) -> GroupedData:
    """Group rows (key columns, then ``extra_cols``) by bitmap word, adding a ``bit`` mask."""
    names, (offsets, width) = [f"key{i}" for i in range(len(schema))], _bit_layout(
        schema
    )
    low_bits = [
        f"shiftleft(int(coalesce({name}, 0) & {(1 << width) - 1}), {offset})"
        for name, offset in offsets.items()
    ]
    word_key = [
        f"shiftright({col}, {width}) AS {col}" if col in offsets else col
        for col in names
    ]
    mask = f"shiftleft(1L, {' | '.join(low_bits) or 0}) AS bit"
    return (
        df.toDF(*names, *extra_cols)
        .selectExpr(*word_key, mask, *extra_cols)
        .groupBy(*names)
    )


def _unpack_keys(words_df: DataFrame, schema: StructType) -> DataFrame:
    offsets, width = _bit_layout(schema)
    exprs = {f"key{i}": f"key{i}" for i in range(len(schema))} | {
        name: f"shiftleft({name}, {width}) | (shiftright(place, {offset}) & {(1 << width) - 1})"
        for name, offset in offsets.items()
    }
    bit_indices = F.sequence(F.lit(0), F.lit((1 << width * len(offsets)) - 1))
    exploded_df = words_df.where("word <> 0").withColumn(
        "place", F.explode(bit_indices)
    )
    key_cols = [
        F.expr(expr).cast(field.dataType) for expr, field in zip(exprs.values(), schema)
    ]
    return (
        exploded_df.where("getbit(word, place) = 1")
        .select(*key_cols)
        .toDF(*schema.names)
    )
