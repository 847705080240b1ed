"""Arithmetic helpers with explicit handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def rate(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return ``per * numerator / denominator``, or null unless ``denominator`` is positive."""
    return F.when(F.col(denominator) > 0, per * F.col(numerator) / F.col(denominator))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    return coalesce_zero(F.sum(F.when(condition, value)))
