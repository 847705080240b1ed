"""Shared training utilities: date-based train/test splits and feature vector assembly."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.sources.scratch import checkpoint_rows

# Negligible weight for the fallback examples that keep a fit well defined on insufficient data.
_FALLBACK_WEIGHT = 1e-6


def split_by_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into matches before and on or after the cutoff, checkpointing to avoid recomputation."""
    df = checkpoint_rows(df)
    return df.where(F.col("start_date") < cutoff), df.where(
        F.col("start_date") >= cutoff
    )


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column that MLlib models expect."""
    return df.withColumn("features", array_to_vector(F.array(*features)))


def build_weighted_examples(
    df: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    """Build MLlib (features, label, weight) rows, deduplicated and weighted by count.

    Match states recur, so the result stays small regardless of the number of matches and is cheap
    to iterate over during training.
    """
    labelled = df.select(F.array(*features).cast("array<double>"), label.cast("double"))
    examples = labelled.toDF("values", "label").groupBy("values", "label").count()
    fallback = df.sparkSession.range(0, 2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)), "id", F.lit(_FALLBACK_WEIGHT)
    )
    vectors = examples.union(fallback).select(
        array_to_vector(F.col("values")), "label", "count"
    )
    return checkpoint_rows(vectors.toDF("features", "label", "weight"))
