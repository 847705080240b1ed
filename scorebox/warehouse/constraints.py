"""Enforce key and check constraints incrementally, so cost scales with the size of the change.

Every committed version satisfies its constraints. The next version can therefore only violate one
through a row in an added file, a key added to the table, or a key removed from a parent table.
These keys are read from the changed files and then looked up in the matching season partitions and
buckets. If no keys change, no other files are read. Keys are pre-aggregated before any shuffle, so
hot keys do not cause skew.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scorebox.functions.sql_text import quoted
from scorebox.operators.key_sets import find_missing_keys, find_duplicate_keys
from scorebox.sources.scratch import materialize
from scorebox.warehouse.catalog import Catalog
from scorebox.warehouse.definitions import (
    Check,
    Constraint,
    Definitions,
    ForeignKey,
    TableDefinition,
    Unique,
    get_table_definitions,
)
from scorebox.warehouse.stored_table import StoredTable


class ConstraintViolationError(ValueError):
    """Raised when a change would violate a constraint. The change is not applied."""

    def __init__(self, table: str, label: str, reason: str) -> None:
        super().__init__(
            f"That would break the constraint {label} of {table}: {reason}."
        )
        self.table, self.label = table, label


@dataclass(frozen=True)
class TableChange:
    """The new and old versions of a table. Without ``old``, all rows are treated as added."""

    new: StoredTable
    old: StoredTable | None = None
    _lost: dict[tuple, DataFrame | None] = field(
        default_factory=dict, compare=False, repr=False
    )

    @property
    def moves_rows(self) -> bool:
        """Whether any data files were added or removed."""
        return (
            self.old is None or self.old.definition.parts != self.new.definition.parts
        )

    def came(self) -> DataFrame:
        """Return the rows in the files added by this change."""
        return self.new.rows_outside(self.old) if self.old else self.new.rows()

    def gained(self, columns: Sequence[str], nulls_equal: bool) -> DataFrame | None:
        """Return the distinct keys in added files but not in removed files, or None if empty."""
        if not self.moves_rows:
            return None
        added_df = self.came()
        removed_df = self.old.rows_outside(self.new) if self.old else added_df.limit(0)
        added_keys_df = materialize(
            find_missing_keys(
                *[
                    select_constraint_keys(df, columns, nulls_equal)
                    for df in (added_df, removed_df)
                ]
            )
        )
        return None if added_keys_df.isEmpty() else added_keys_df

    def vanished(self, foreign_key: ForeignKey) -> DataFrame | None:
        """Return the keys deleted from this parent, using the child's column names, or None."""
        cache_key = (tuple(foreign_key.parent_columns), foreign_key.nulls_equal)
        if cache_key not in self._lost:
            candidate_keys_df = TableChange(self.old, self.new).gained(*cache_key)
            deleted_keys_df = (
                None
                if candidate_keys_df is None
                else materialize(
                    find_orphan_keys(candidate_keys_df, foreign_key, self.new)
                )
            )
            self._lost[cache_key] = deleted_keys_df
        return (
            None
            if (deleted_keys_df := self._lost[cache_key]) is None
            else deleted_keys_df.toDF(*foreign_key.columns)
        )


def enforce_constraints(
    catalog: Catalog, before: Definitions, after: Definitions
) -> None:
    """Raise :class:`ConstraintViolationError` if the changed tables violate any constraint.

    A full scan is only needed for a new constraint, or when a table or column is replaced.
    """
    old_tables_by_id = {
        definition.identity: definition
        for definition in get_table_definitions(before).values()
    }
    changes = {}
    for name, table in get_table_definitions(after).items():
        old_table = get_table_definitions(before).get(name) or old_tables_by_id.get(
            table.identity
        )
        baseline = (
            StoredTable(catalog, old_table)
            if old_table and _is_comparable(old_table, table)
            else None
        )
        changes[name] = TableChange(StoredTable(catalog, table), baseline)

    for name, change in changes.items():
        for label, constraint in change.new.definition.constraints.items():
            involved_tables = (
                {name, constraint.parent}
                if isinstance(constraint, ForeignKey)
                else {name}
            )
            if all(
                before.get(table_name) == after.get(table_name)
                for table_name in involved_tables
            ):
                continue
            if reason := _get_definition_error(name, constraint, changes):
                raise ConstraintViolationError(name, label, reason)
            already_enforced = (
                change.old
                and change.old.definition.constraints.get(label) == constraint
            )
            change_to_validate = change if already_enforced else TableChange(change.new)
            for description, violations_df in _find_violations(
                name, constraint, change_to_validate, changes
            ):
                if (sample_row := violations_df.first()) is not None:
                    raise ConstraintViolationError(
                        name, label, f"{sample_row.asDict()} {description}"
                    )


def select_constraint_keys(
    df: DataFrame, columns: Sequence[str], nulls_equal: bool
) -> DataFrame:
    """Select the key columns, preserving the DataFrame's column name casing.

    Keys containing a null are exempt and filtered out unless ``nulls_equal`` is set.
    """
    names_by_lowercase = {name.lower(): name for name in df.columns}
    keys_df = df.select(
        *[quoted(names_by_lowercase.get(name.lower(), name)) for name in columns]
    )
    return keys_df if nulls_equal else keys_df.where(~has_null(columns))


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns))


def violates_check(check: Check) -> Column:
    """Return a predicate that is true when the condition is false. Null is not a violation."""
    return F.expr(check.condition).eqNullSafe(False)


def rename_keys_for_table(
    table: StoredTable, columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Rename the key columns to match the table's names for ``columns``."""
    return keys_df.toDF(*[table.definition.column(name).name for name in columns])


def find_matching_stored_keys(
    table: StoredTable, columns: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Return the key of each stored row matching ``keys_df``, using the input's column names."""
    lookup_keys_df = rename_keys_for_table(table, columns, keys_df)
    return (
        table.located_matching(lookup_keys_df)
        .select(*map(quoted, lookup_keys_df.columns))
        .toDF(*keys_df.columns)
    )


def find_orphan_keys(
    keys_df: DataFrame, foreign_key: ForeignKey, parent: StoredTable
) -> DataFrame:
    """Return the distinct keys missing from the parent table, using the child's column names."""
    lookup_keys_df = rename_keys_for_table(parent, foreign_key.parent_columns, keys_df)
    parent_keys_df = parent.located_near(lookup_keys_df).select(
        *map(quoted, lookup_keys_df.columns)
    )
    return find_missing_keys(lookup_keys_df, parent_keys_df).toDF(*foreign_key.columns)


def _find_violations(
    table_name: str,
    constraint: Constraint,
    change: TableChange,
    changes: Mapping[str, TableChange],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a description of each possible violation with the offending rows or keys, if any."""
    if isinstance(constraint, ForeignKey):
        yield from _find_foreign_key_violations(
            constraint, change, changes[constraint.parent]
        )
    elif isinstance(constraint, Unique) and change.moves_rows:
        yield from _find_unique_violations(constraint, change)
    elif isinstance(constraint, Check) and change.moves_rows:
        yield f"fails {constraint.condition}", change.came().alias(table_name).where(
            violates_check(constraint)
        )


def _find_unique_violations(
    unique_key: Unique, change: TableChange
) -> Iterator[tuple[str, DataFrame]]:
    if unique_key.primary and not unique_key.nulls_equal:
        yield "has a null", select_constraint_keys(
            change.came(), unique_key.columns, True
        ).where(has_null(unique_key.columns))
    yield "is repeated", find_duplicate_keys(
        select_constraint_keys(
            change.came(), unique_key.columns, unique_key.nulls_equal
        )
    )
    if (
        change.old
        and (added_keys_df := change.gained(unique_key.columns, unique_key.nulls_equal))
        is not None
    ):
        yield "is repeated", find_duplicate_keys(
            find_matching_stored_keys(change.new, unique_key.columns, added_keys_df)
        )


def _find_foreign_key_violations(
    foreign_key: ForeignKey, child: TableChange, parent: TableChange
) -> Iterator[tuple[str, DataFrame]]:
    if parent.old is None:
        child = TableChange(child.new)
    if (
        added_keys_df := child.gained(foreign_key.columns, foreign_key.nulls_equal)
    ) is not None:
        yield f"is not in {foreign_key.parent}", find_orphan_keys(
            added_keys_df, foreign_key, parent.new
        )
    if (
        child.old
        and child.new.definition.parts
        and (deleted_keys_df := parent.vanished(foreign_key)) is not None
    ):
        yield f"would no longer be in {foreign_key.parent}", find_matching_stored_keys(
            child.new, foreign_key.columns, deleted_keys_df
        )


def _get_definition_error(
    table_name: str, constraint: Constraint, changes: Mapping[str, TableChange]
) -> str | None:
    """Return why the constraint is invalid for the current schemas, or None. Reads no data."""
    df = changes[table_name].new.rows().alias(table_name)
    try:
        if isinstance(constraint, Check):
            plan = df.where(constraint.condition)._jdf.queryExecution().analyzed()
            depends_only_on_row = (
                plan.deterministic() and plan.subqueriesAll().isEmpty()
            )
            return (
                None
                if depends_only_on_row
                else "a check must follow from the row alone"
            )
        key_types = _get_key_types(df, constraint.columns)
        if isinstance(constraint, Unique):
            return None
        if constraint.parent not in changes:
            return f"there is no table {constraint.parent}"
        parent_key_types = _get_key_types(
            changes[constraint.parent].new.rows(), constraint.parent_columns
        )
        return (
            None
            if key_types == parent_key_types
            else f"its types are not those in {constraint.parent}"
        )
    except AnalysisException as error:
        return str(error).partition(". ")[0]


def _get_key_types(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the key column types, treating all integral types as equivalent.

    The ``orderBy`` makes Spark reject types that it cannot compare.
    """
    schema = (
        select_constraint_keys(df, columns, True).orderBy(*map(quoted, columns)).schema
    )
    data_types = [key_field.dataType for key_field in schema]
    return [
        "integer" if isinstance(data_type, IntegralType) else data_type.simpleString()
        for data_type in data_types
    ]


def _is_comparable(old: TableDefinition, new: TableDefinition) -> bool:
    """Return whether both define the same table, with no name remapped to a new physical column."""
    old_physical_names = {
        column.name.lower(): column.stored_as for column in old.columns
    }
    return old.identity == new.identity and all(
        old_physical_names.get(column.name.lower(), column.stored_as)
        == column.stored_as
        for column in new.columns
    )
