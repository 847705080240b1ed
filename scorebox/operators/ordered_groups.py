"""Running totals and lagged values over groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorebox.functions.numbers import coalesce_zero
from scorebox.operators.relational import null_safe_join
from scorebox.sources.scratch import checkpoint_rows


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups, without requiring a group to fit in one task.

    A plain window sends a whole group to one task, which fails on skewed keys, such as a team that
    plays a third of all matches. Here rows are range-partitioned evenly, regardless of group
    boundaries. Windows run within each partition, and a group that spans partitions carries one
    summary row across each boundary.
    """

    _sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Order the rows ascending, nulls first. ``order`` must have no ties within a group."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        # Range boundaries are sampled, so checkpoint before anything depends on them.
        return cls(
            checkpoint_rows(
                partitioned_df.withColumn("_slice", F.spark_partition_id())
            ),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self._sliced.drop("_slice")

    def where(self, condition: Column) -> OrderedGroups:
        """Keep the rows that meet the condition."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_running_totals(self, **amounts: Column) -> OrderedGroups:
        """Add each amount's cumulative sum within the group, including the current row."""
        running_window = self._in_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        sums = {name: F.sum(amount) for name, amount in amounts.items()}
        return self._with_carry(
            local={name: total.over(running_window) for name, total in sums.items()},
            summaries=sums,
            carry=lambda summary: F.sum(summary).over(preceding_window),
            combine=lambda local, carried: coalesce_zero(local)
            + coalesce_zero(carried),
        )

    def with_previous(self, **values: Column) -> OrderedGroups:
        """Add each value lagged by one row within the group; null for the group's first row."""
        # The struct distinguishes a null previous value from no previous row in the partition.
        structs = {
            name: F.struct(value.alias("value")) for name, value in values.items()
        }
        return self._with_carry(
            local={
                name: F.lag(col).over(self._in_slice()) for name, col in structs.items()
            },
            summaries={
                name: F.max_by(col, F.struct(*self.order))
                for name, col in structs.items()
            },
            carry=lambda summary: F.lag(summary).over(self._across_slices()),
            combine=lambda local, carried: F.coalesce(local, carried)["value"],
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")

    def _with_carry(
        self,
        local: Mapping[str, Column],
        summaries: Mapping[str, Column],
        carry: Callable[[str], Column],
        combine: Callable[[str, str], Column],
    ) -> OrderedGroups:
        """Compute columns per partition and combine them with the carry from earlier partitions."""
        partition_keys = [*self.keys, "_slice"]
        carry_cols = {name: f"_carried_{name}" for name in local}
        carry_df = (
            self._sliced.groupBy(*partition_keys)
            .agg(*[summary.alias(name) for name, summary in summaries.items()])
            .withColumns({carry_cols[name]: carry(name) for name in summaries})
            .withColumn("_continues", F.row_number().over(self._across_slices()) > 1)
            .where("_continues")
            .select(*partition_keys, *carry_cols.values())
        )
        # At most one group spans a boundary, so there are fewer carry rows than shuffle partitions.
        joined_df = null_safe_join(
            self._sliced.withColumns(local),
            F.broadcast(carry_df),
            partition_keys,
            "left",
        )
        result_df = joined_df.withColumns(
            {name: combine(name, carry_cols[name]) for name in local}
        )
        return replace(self, _sliced=result_df.drop(*carry_cols.values()))
