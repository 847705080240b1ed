"""Time travel to earlier database versions, and row-level diffs between table versions.

Data files are immutable. An old version's metadata therefore stays valid as long as its files
exist, and two versions can only differ in the files they do not share.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.functions.sql_text import quoted
from scorebox.keys import MATCH_KEY
from scorebox.operators.parallel import estimate_num_partitions
from scorebox.warehouse.definitions import Definitions, make_unique_name
from scorebox.warehouse.stored_table import StoredTable
from scorebox.warehouse.tables import Edit
from scorebox.warehouse.transactions import Transactional

# Net change in a row's occurrence count between versions; negative if copies were removed.
COPIES_ADDED = "copies_added"


class ExpiredVersion(RuntimeError):
    """An earlier version cannot be read in full because some of its files have been deleted."""


class PastVersion(Transactional):
    """A read-only snapshot of an earlier version, with the same API and SQL as a database.

    Use it as a context manager so that its Spark catalog entries are cleaned up.
    """

    def __init__(self, database: Transactional, definitions: Definitions) -> None:
        super().__init__(
            database.catalog, make_unique_name("version"), database.buckets
        )
        self._definitions = definitions

    def __enter__(self) -> PastVersion:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._names:
            self._names.drop()
        self._names = None

    def definitions(self) -> Definitions:
        """Return the table and view definitions as of this version."""
        return self._definitions

    def apply(self, edit: Edit) -> None:
        """Discard the edit and raise an error, because past versions are read-only."""
        self.discard(edit)
        raise ValueError("An earlier version cannot be edited; restore it first.")


def get_signed_rows(old: StoredTable, new: StoredTable, sign_column: str) -> DataFrame:
    """Return rows from files unique to one version, with ``sign_column`` -1 (old) or 1 (new).

    Versions of the same table are both read with the newer schema, so schema changes alone produce
    no diff. Different tables are read in full, and columns missing from the older one are null.
    """
    if old.definition.identity == new.definition.identity:
        old = replace(
            old, definition=replace(new.definition, parts=old.definition.parts)
        )
    added_df = new.rows_outside(old)
    removed_df = old.rows_outside(new)
    if sign_column.lower() in map(str.lower, added_df.columns):
        raise ValueError(
            f"The table has a column {sign_column}; choose another name for the count."
        )
    aligned_columns = [
        (
            F.col(quoted(field.name))
            if field.name in removed_df.columns
            else F.lit(None)
        ).cast(field.dataType)
        for field in added_df.schema
    ]
    return added_df.withColumn(sign_column, F.lit(1)).union(
        removed_df.select(*aligned_columns, F.lit(-1))
    )


def compute_net_changes(
    old: StoredTable, new: StoredTable, count_column: str
) -> DataFrame:
    """Return each distinct row whose count differs between versions, with the net change."""
    signed_df = get_signed_rows(old, new, count_column)
    delta = F.col(quoted(count_column))
    if set(MATCH_KEY) <= set(signed_df.columns[:-1]):
        # Co-locate each match's rows, since they compress much better together.
        signed_df = signed_df.repartition(
            estimate_num_partitions(signed_df), *MATCH_KEY
        )
    net_df = signed_df.groupBy(*map(quoted, signed_df.columns[:-1])).agg(
        F.sum(delta).alias(count_column)
    )
    return net_df.where(delta != 0)
