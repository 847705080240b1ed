"""MERGE a source DataFrame into a table, applying updates, deletes and inserts in one operation.

The target is joined to the source using only the columns that the clauses reference. The resulting
change set, keyed by file and row, is materialized so that each clause is evaluated once. Only the
affected files are then read in full and rewritten (copy-on-write).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.functions.sql_text import expression, quoted
from scorebox.operators.lookups import split_by_bloom_filter
from scorebox.operators.numbering import with_row_index
from scorebox.sources.scratch import materialize, temporary_folder
from scorebox.warehouse.definitions import TableDefinition
from scorebox.warehouse.stored_table import FILE, LOCATION, StoredTable

_CLAUSE = "_merge_clause"
_DELETED = "_merge_deleted"
_VALUES = "_merge_values"


@dataclass(frozen=True)
class Assign:
    """An UPDATE or INSERT clause. Without ``values``, source columns are assigned by name."""

    values: Mapping[str, Column | str] | None = None
    where: Column | str = "true"


@dataclass(frozen=True)
class Delete:
    """A DELETE clause that removes the target row."""

    where: Column | str = "true"


Clause = Assign | Delete


@dataclass(frozen=True)
class Merge:
    """A MERGE specification. In each clause list, the first clause with a true condition applies.

    Attributes:
        on: Join condition between the target and the source.
        matched: Clauses for target rows that match a source row.
        not_matched: Insert clauses for unmatched source rows. Omitted columns get their defaults.
        not_in_source: Clauses for target rows with no matching source row.
        target: Alias of the target table in expressions.
        source: Alias of the source in expressions.
        equated: Equi-join keys implied by ``on``, mapping target columns to source columns.
            Including the season or bucket key enables partition or bucket pruning.
    """

    on: Column | str
    matched: Sequence[Clause] = ()
    not_matched: Sequence[Assign] = ()
    not_in_source: Sequence[Clause] = ()
    target: str = "target"
    source: str = "source"
    equated: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def by_keys(cls, keys: Sequence[str], **clauses: Sequence[Clause]) -> Merge:
        """Create a merge that joins on the given keys using null-safe equality."""
        join_condition = " AND ".join(
            f"target.{key} <=> source.{key}" for key in map(quoted, keys)
        )
        return cls(join_condition, equated={key: key for key in keys}, **clauses)


class MergeCounts(NamedTuple):
    """The number of rows updated, deleted and inserted by a merge."""

    updated: int
    deleted: int
    inserted: int


def execute_merge(
    table: StoredTable,
    source_df: DataFrame,
    merge: Merge,
    resolution_context: Callable[[], AbstractContextManager],
) -> tuple[TableDefinition, MergeCounts]:
    """Write the merged rows and return the uncommitted table definition and affected row counts.

    Table references in expressions are resolved inside a ``resolution_context()`` block.
    """
    with temporary_folder(source_df.sparkSession, "merge") as temp_dir:
        source_df = materialize(source_df, temp_dir).hint("merge").alias(merge.source)
        keys_df = source_df.select(
            *[
                F.col(quoted(source_key)).alias(target_key)
                for target_key, source_key in merge.equated.items()
            ]
        )
        candidates_df = table.located_near(keys_df)
        if merge.equated:
            candidates_df, _ = split_by_bloom_filter(candidates_df, keys_df)
        # Use a sort-merge join: compression can make a large table look small enough to broadcast.
        candidates_df = candidates_df.hint("merge").alias(merge.target)
        with resolution_context():
            changes_df = _compute_row_changes(table, candidates_df, source_df, merge)
            inserts_df = _build_insert_rows(
                table,
                source_df.join(candidates_df, expression(merge.on), "left_anti"),
                merge,
            )
        changes_df, inserts_df = materialize(changes_df, temp_dir), materialize(
            inserts_df, temp_dir
        )

        affected_files, updated_count, deleted_count = _summarize_changes(changes_df)
        counts = MergeCounts(updated_count, deleted_count, inserts_df.count())
        if not any(counts):
            return table.definition, counts
        merged_df = _apply_row_changes(table.located_in(affected_files), changes_df)
        if counts.inserted:
            next_index = table.definition.next_index
            merged_df = merged_df.unionByName(
                inserts_df
                if next_index is None
                else with_row_index(inserts_df, first=next_index)
            )
        return table.replacing_files(affected_files, table.written(merged_df)), counts


def _compute_row_changes(
    table: StoredTable, candidates_df: DataFrame, source_df: DataFrame, merge: Merge
) -> DataFrame:
    """Return each affected row's location, delete flag and values for all assigned columns."""
    join_condition = expression(merge.on)
    target_df = table.located().alias(merge.target)
    all_clauses = [*merge.matched, *merge.not_in_source]
    assigned_columns = sorted(
        {
            name
            for clause in all_clauses
            for name in _resolve_assignments(table, clause, merge)
        }
    )
    current_values = {
        name: F.col(f"{quoted(merge.target)}.{quoted(name)}")
        for name in assigned_columns
    }

    def evaluate_clauses(df: DataFrame, clauses: Sequence[Clause]) -> DataFrame:
        delete_indices = [
            index for index, clause in enumerate(clauses) if isinstance(clause, Delete)
        ]
        is_deleted = F.col(_CLAUSE).isin(delete_indices).alias(_DELETED)
        row_change = F.struct(
            is_deleted, *_select_clause_values(table, clauses, merge, current_values)
        )
        return _with_clause(df, clauses).select(*LOCATION, row_change.alias(_VALUES))

    matched_df = candidates_df.join(source_df, join_condition)
    unmatched_df = target_df.join(source_df, join_condition, "left_anti")
    return evaluate_clauses(matched_df, merge.matched).union(
        evaluate_clauses(unmatched_df, merge.not_in_source)
    )


def _build_insert_rows(
    table: StoredTable, unmatched_df: DataFrame, merge: Merge
) -> DataFrame:
    columns = table.definition.settable_columns()
    defaults = table.assigned(
        {column.name: column.default or "NULL" for column in columns}
    )
    values = _select_clause_values(table, merge.not_matched, merge, defaults)
    return _with_clause(unmatched_df, merge.not_matched).select(*values)


def _with_clause(df: DataFrame, clauses: Sequence[Clause]) -> DataFrame:
    """Add the index of each row's first applicable clause, dropping rows that have none.

    If there are no clauses, Spark skips the scan.
    """
    clause_indices = [
        F.when(expression(clause.where), index) for index, clause in enumerate(clauses)
    ]
    first_index = F.coalesce(*clause_indices, F.lit(None).cast("int"))
    return df.withColumn(_CLAUSE, first_index).where(F.isnotnull(_CLAUSE))


def _resolve_assignments(
    table: StoredTable, clause: Clause, merge: Merge
) -> dict[str, Column]:
    if isinstance(clause, Delete):
        return {}
    if clause.values is not None:
        return table.assigned(clause.values)
    names = [column.name for column in table.definition.settable_columns()]
    return table.assigned(
        {name: f"{quoted(merge.source)}.{quoted(name)}" for name in names}
    )


def _select_clause_values(
    table: StoredTable,
    clauses: Sequence[Clause],
    merge: Merge,
    fallback_values: Mapping[str, Column],
) -> list[Column]:
    """Build column expressions that take the value assigned by the row's clause, or the fallback."""
    column_exprs = dict(fallback_values)
    for index, clause in enumerate(clauses):
        for name, value in _resolve_assignments(table, clause, merge).items():
            column_exprs[name] = F.when(F.col(_CLAUSE) == index, value).otherwise(
                column_exprs[name]
            )
    return [value.alias(name) for name, value in column_exprs.items()]


def _summarize_changes(changes_df: DataFrame) -> tuple[list[str], int, int]:
    """Return the affected files and the updated and deleted row counts."""
    row_stats_df = changes_df.groupBy(*LOCATION).agg(
        F.count("*").alias("sources"),
        F.bool_and(F.col(_VALUES)[_DELETED]).alias("goes"),
    )
    file_stats_df = row_stats_df.groupBy(FILE).agg(
        F.expr("count_if(NOT goes) AS updated"),
        F.expr("count_if(goes) AS deleted"),
        F.expr("count_if(NOT goes AND sources > 1) AS disputed"),
    )
    file_stats = file_stats_df.collect()
    if conflict_count := sum(row.disputed for row in file_stats):
        raise ValueError(
            f"Several source rows would change the same row, in {conflict_count} cases."
        )
    affected_files = [row[FILE] for row in file_stats]
    return (
        affected_files,
        sum(row.updated for row in file_stats),
        sum(row.deleted for row in file_stats),
    )


def _apply_row_changes(target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    values = F.col(_VALUES)
    updates = {
        name: F.when(values.isNotNull(), values[name]).otherwise(F.col(quoted(name)))
        for name in changes_df.schema[_VALUES].dataType.names
        if name != _DELETED
    }
    candidates_df, unchanged_df = split_by_bloom_filter(
        target_df, changes_df.select(*LOCATION)
    )
    joined_df = candidates_df.join(changes_df.hint("merge"), list(LOCATION), "left")
    updated_df = (
        joined_df.where(~values[_DELETED].eqNullSafe(True))
        .withColumns(updates)
        .drop(_VALUES)
    )
    return updated_df.unionByName(unchanged_df).drop(*LOCATION)
