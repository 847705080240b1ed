"""Incrementally refreshed summary tables. Refresh cost scales with source changes, not source size.

A summary records the database version it reflects. A refresh aggregates the files added to the
source since that version, subtracts the files removed, and merges the deltas into the summary. The
new totals and version are committed atomically, so each edit is applied exactly once.
"""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegralType

from scorebox.functions.numbers import coalesce_zero
from scorebox.functions.sql_text import quoted
from scorebox.warehouse.database import Database
from scorebox.warehouse.definitions import (
    SummaryDefinition,
    TableDefinition,
    get_table_definitions,
)
from scorebox.warehouse.merging import Assign, Delete, Merge
from scorebox.warehouse.stored_table import StoredTable
from scorebox.warehouse.tables import Edit, Tables
from scorebox.warehouse.versions import ExpiredVersion, get_signed_rows

ROW_COUNT = "row_count"
_SIGN_COLUMN = "_summary_sign"


def create_summary(
    database: Database,
    name: str,
    source_name: str,
    group_keys: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> None:
    """Create a summary table with a ``row_count`` and the requested sums for each group.

    Args:
        database: Database containing both tables. The summary can be refreshed whenever the
            database is open.
        name: Name of the summary table to create.
        source_name: Table to aggregate, which may itself be a summary.
        group_keys: One or more columns to group by. Null is a valid key value.
        sum_exprs: Mapping from output column name to a SQL expression: an integer to sum or a
            condition to count. Each must depend only on the current row. Nulls are ignored.
    """
    if not group_keys:
        raise ValueError("A summary needs a column to group by.")
    summary = SummaryDefinition(
        source_name, list(group_keys), dict(sum_exprs), database.version()
    )
    with database.transaction() as transaction:
        transaction.require_free(name)
        _rebuild_summary(
            transaction, name, summary, _get_source_table(database, summary)
        )
        _record_refresh(transaction, name, summary)


def refresh_summary(database: Database, name: str) -> str:
    """Refresh a summary and return its status: 'current', 'adjusted' or 'rebuilt'.

    Falls back to a full rebuild if the source was replaced or altered, if files removed from the
    source are no longer available, or if the summary table was edited directly.
    """
    with database.transaction() as transaction:
        definition = transaction.definition(name)
        if definition.summary is None:
            raise ValueError(f"Table {name} is not a summary.")
        summary = replace(definition.summary, version=database.version())
        previous_source = _get_source_at_last_refresh(database, definition)
        current_source = _get_source_table(database, summary)
        if previous_source == current_source:
            return "current"
        is_incremental = (
            previous_source is not None
            and previous_source.definition.is_laid_out_like(current_source.definition)
        )
        if is_incremental:
            _apply_summary_deltas(
                transaction,
                name,
                summary,
                get_signed_rows(previous_source, current_source, _SIGN_COLUMN),
            )
        else:
            _rebuild_summary(transaction, name, summary, current_source)
        _record_refresh(transaction, name, summary)
    return "adjusted" if is_incremental else "rebuilt"


def refresh_summaries(database: Database) -> dict[str, str]:
    """Refresh all summaries in dependency order and return the status of each."""
    definitions = get_table_definitions(database.definitions())
    statuses = {}
    pending = {
        name: definition.summary.source
        for name, definition in definitions.items()
        if definition.summary
    }

    def refresh_with_dependencies(name: str) -> None:
        if name in pending:
            refresh_with_dependencies(pending.pop(name))
            statuses[name] = refresh_summary(database, name)

    for name in sorted(pending):
        refresh_with_dependencies(name)
    return statuses


def _get_source_table(database: Database, summary: SummaryDefinition) -> StoredTable:
    snapshot = database.as_of(summary.version, summary.source)
    return StoredTable(database.catalog, snapshot.definition(summary.source))


def _get_source_at_last_refresh(
    database: Database, definition: TableDefinition
) -> StoredTable | None:
    """Return the source snapshot at the last refresh, or None if it expired or the summary was edited."""
    if definition.summary.digest != _compute_digest(definition):
        return None
    try:
        return _get_source_table(database, definition.summary)
    except ExpiredVersion:
        return None


def _rebuild_summary(
    tables: Tables, name: str, summary: SummaryDefinition, source: StoredTable
) -> None:
    totals_df = _totals(source.rows().withColumn(_SIGN_COLUMN, F.lit(1)), summary)
    tables.replace(name, totals_df, numbered=False)


def _apply_summary_deltas(
    tables: Tables, name: str, summary: SummaryDefinition, signed_df: DataFrame
) -> None:
    measure_columns = [ROW_COUNT, *summary.sums]
    deltas_df = _totals(signed_df, summary).where(
        " OR ".join(f"{quoted(column)} <> 0" for column in measure_columns)
    )
    assignments = {
        column: f"target.{quoted(column)} + source.{quoted(column)}"
        for column in measure_columns
    }
    matched_actions = [Delete(f"{assignments[ROW_COUNT]} = 0"), Assign(assignments)]
    tables.merge(
        name,
        deltas_df,
        Merge.by_keys(summary.keys, matched=matched_actions, not_matched=[Assign()]),
    )


def _totals(signed_df: DataFrame, summary: SummaryDefinition) -> DataFrame:
    """Compute the signed row count and sums for each group.

    Fractional types are rejected because rounding errors would accumulate across refreshes.
    """
    measures = {name: F.expr(expr) for name, expr in summary.sums.items()}
    for name, field in zip(
        measures, signed_df.select(*measures.values()).schema, strict=True
    ):
        if not isinstance(field.dataType, IntegralType | BooleanType):
            raise ValueError(f"{name} is neither a whole number nor a condition.")
    sum_exprs = [
        coalesce_zero(F.sum(measure.cast("long") * F.col(_SIGN_COLUMN))).alias(name)
        for name, measure in measures.items()
    ]
    return signed_df.groupBy(*map(quoted, summary.keys)).agg(
        F.sum(_SIGN_COLUMN).alias(ROW_COUNT), *sum_exprs
    )


def _record_refresh(tables: Tables, name: str, summary: SummaryDefinition) -> None:
    definition = tables.definition(name)
    updated_definition = replace(
        definition, summary=replace(summary, digest=_compute_digest(definition))
    )
    tables.submit(Edit.of({name: definition}, {name: updated_definition}))


def _compute_digest(definition: TableDefinition) -> str:
    definition_json = json.dumps(
        asdict(replace(definition, summary=None)), sort_keys=True
    )
    return hashlib.sha256(definition_json.encode()).hexdigest()
