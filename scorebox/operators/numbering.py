"""Consecutive row numbers, without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.keys import INDEX
from scorebox.sources.scratch import materialize

# monotonically_increasing_id() puts the row offset in this many low bits, below the partition id.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order_by: Sequence[str] = (), first: int = 0
) -> DataFrame:
    """Prepend a consecutive ``index`` column, following ``order_by`` (no ties; nulls first).

    Without ``order_by``, rows are numbered in their existing order and are not shuffled.
    """
    if order_by:
        df = df.orderBy(*order_by)

    # The ids are non-deterministic, so materialize them before counting rows per partition.
    with_id_df = materialize(
        df.select(F.struct("*"), F.monotonically_increasing_id()).toDF("row", "id")
    )
    partition = F.shiftright("id", _ROW_BITS).cast("int")
    partition_sizes = dict(with_id_df.groupBy(partition).count().collect())
    offsets = []
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{first - (partition_id << _ROW_BITS)}L")
        first += partition_sizes.get(partition_id, 0)
    offset = F.expr(f"array({', '.join(offsets)})")[partition]
    return with_id_df.select((F.col("id") + offset).alias(INDEX), "row.*")
