"""Helpers for building document keys and joining small result sets back to their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.operators.relational import null_safe_join

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOC_KEY = ("doc_id", "text_hash")
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def unicode_text() -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def select_keyed_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, the text and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def pack_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a ``row`` struct to avoid name collisions."""
    return select_keyed_text(docs, F.struct("*").alias("row")).drop("text")


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in ``excluded_keys``."""
    return null_safe_join(
        pack_rows_with_key(docs), excluded_keys.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("row.*")
