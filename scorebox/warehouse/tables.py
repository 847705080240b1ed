"""Read and write operations on named tables, shared by databases and transactions."""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.functions.sql_text import expression, quoted
from scorebox.keys import INDEX
from scorebox.operators.lookups import split_by_bloom_filter, anti_join
from scorebox.operators.numbering import with_row_index
from scorebox.operators.parallel import for_each_concurrently
from scorebox.sources import scratch
from scorebox.warehouse.catalog import Catalog, Namespace, naming_lock
from scorebox.warehouse.definitions import (
    ColumnDefinition,
    Constraint,
    Definition,
    Definitions,
    TableDefinition,
    Unique,
    ViewDefinition,
    superseded,
    get_table_definitions,
)
from scorebox.warehouse.merging import Merge, MergeCounts, execute_merge
from scorebox.warehouse.statements import has_repeatable_subquery
from scorebox.warehouse.stored_table import (
    LOCATION,
    StoredTable,
    select_row_locators,
    count_rows_per_file,
)

Change = Callable[[DataFrame], DataFrame]
# Maps table and view names to their definitions; None marks an unused name.
DefinitionsByName = Mapping[str, Definition | None]

_SELECTED_COLUMN = "_selected_for_edit"
_SMALL_FILE_BYTES = 8 << 20
# Types whose equal values are always identical, unlike 0.0 and -0.0 or collated strings.
_EXACT_TYPES = (
    r"(tiny|small|big)?int|boolean|string|binary|date|timestamp(_ntz)?|decimal\(.*\)"
)


class ConflictingEdit(RuntimeError):
    """A table was modified concurrently after an edit read it. Nothing was applied; retry."""


@dataclass(frozen=True)
class Edit:
    """The definitions before and after a change, and its effect on the stored data."""

    before: DefinitionsByName = field(default_factory=dict)
    after: DefinitionsByName = field(default_factory=dict)
    written: frozenset[str] = frozenset()
    superseded: frozenset[str] = frozenset()
    dropped: frozenset[str] = frozenset()

    @classmethod
    def of(cls, before: DefinitionsByName, after: DefinitionsByName) -> Edit:
        """Build an edit, deriving its new folders, superseded data and dropped table IDs."""
        old_folders, new_folders = (
            {
                posixpath.dirname(part)
                for table in get_table_definitions(definitions).values()
                for part in table.parts
            }
            for definitions in (before, after)
        )
        dropped = {
            table.identity
            for name, table in get_table_definitions(before).items()
            if not after[name]
        }
        return cls(
            before,
            after,
            *map(
                frozenset,
                (new_folders - old_folders, superseded(before, after), dropped),
            ),
        )

    def followed_by(self, next_edit: Edit) -> Edit:
        """Combine this edit and a subsequent one into a single edit."""
        return Edit(
            {**next_edit.before, **self.before},
            {**self.after, **next_edit.after},
            self.written | next_edit.written,
            self.superseded | next_edit.superseded,
            self.dropped | next_edit.dropped,
        )

    def applied_to(self, definitions: Definitions) -> Definitions:
        """Return the updated definitions, or raise if any changed since this edit read them."""
        if conflicts := [
            name
            for name, expected in self.before.items()
            if definitions.get(name) != expected
        ]:
            raise ConflictingEdit(
                f"Another edit has changed {', '.join(sorted(conflicts))}."
            )
        return {
            name: definition
            for name, definition in {**definitions, **self.after}.items()
            if definition
        }


class Tables(ABC):
    """Named tables and views. Each edit is computed in full before it is applied."""

    def __init__(self, catalog: Catalog, name: str, buckets: int) -> None:
        self.catalog = catalog
        self.spark = catalog.spark
        self.location = catalog.location
        self.name, self.buckets = name, buckets
        self._names: Namespace | None = None

    @abstractmethod
    def definitions(self) -> Definitions:
        """Return the current definition of every table and view."""

    @abstractmethod
    def apply(self, edit: Edit) -> None:
        """Apply an edit, or raise :class:`ConflictingEdit`."""

    def submit(self, edit: Edit) -> None:
        """Apply an edit, deleting its files on conflict.

        Any other failure keeps the files, because the edit may have been committed.
        """
        try:
            self.apply(edit)
        except ConflictingEdit:
            self.discard(edit)
            raise

    def discard(self, edit: Edit) -> None:
        """Remove the files of an edit that will never be applied."""
        for folder in edit.written:
            scratch.remove_owned_path(self.spark, self.catalog.path(folder))

    def own_names(self) -> list[str]:
        """Return the catalog database names that can qualify these tables in SQL."""
        return [self.name]

    def names(self) -> list[str]:
        """Return the sorted table and view names."""
        return sorted(self.definitions())

    def __contains__(self, name: str) -> bool:
        return name in self.definitions()

    def kind(self, name: str) -> str:
        """Return the type of the named object: 'table' or 'view'."""
        return "view" if isinstance(self._meaning(name), ViewDefinition) else "table"

    def definition(self, name: str) -> TableDefinition:
        """Return a table's definition: its columns, layout and files."""
        if isinstance(definition := self._meaning(name), ViewDefinition):
            raise ValueError(f"{name} is a view, not a table.")
        return definition

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a table or view. Later edits do not change the result."""
        return self.tables(name)[name]

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the named tables and views (all by default)."""
        tables = get_table_definitions(self.definitions())
        if names and tables.keys() >= set(names):
            return {
                name: StoredTable(self.catalog, tables[name]).rows() for name in names
            }
        with self.as_current():
            requested_names = names or self.names()
            return {
                name: self.spark.table(f"{self.name}.{quoted(name)}")
                for name in requested_names
            }

    def rows_where(self, name: str, condition: Column | str) -> DataFrame:
        """Filter a table by a condition, which may query the other tables by name."""
        with self.as_current():
            return self.table(name).alias(name).where(condition)

    def rows_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on its columns, using null-safe equality.

        Only the season partitions and buckets that can contain the keys are read.
        """
        return self._stored(name).located_matching(keys).drop(*LOCATION)

    def rows_maybe_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return :meth:`rows_matching` plus Bloom filter false positives, without a shuffle."""
        candidates_df, _ = split_by_bloom_filter(
            self._stored(name).located_near(keys), keys, keys.count()
        )
        return candidates_df.drop(*LOCATION)

    def broken_views(self) -> dict[str, AnalysisException]:
        """Return the analysis error for each view that no longer resolves."""
        return self._namespace().broken_views

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Resolve unqualified SQL names against these tables and views within the block."""
        with naming_lock, self._namespace().as_current():
            yield

    def for_each(
        self, names: Iterable[str], edit_table: Callable[[str], object]
    ) -> None:
        """Run independent edits of different tables concurrently."""
        for_each_concurrently(self.spark, names, edit_table)

    def replace(self, name: str, df: DataFrame, numbered: bool = True) -> None:
        """Overwrite a table with ``df``, creating or redefining the table as needed.

        If ``numbered``, a leading BIGINT ``index`` column becomes an identity column: it cannot be
        updated, and it auto-increments on insert. Existing constraints remain enforced.
        """
        old_definition = self.definitions().get(name)
        columns = map(ColumnDefinition.of, df.schema)
        self._define(name, old_definition, self._filled(name, columns, df, numbered))

    def draft(self, name: str, df: DataFrame) -> StoredTable:
        """Stage rows in a table's storage layout without adding them to the table."""
        table = self._stored(name)
        return table.written(_conform_to_table(name, table, df))

    def replace_seasons(
        self, name: str, seasons: Collection[str | None], staged: StoredTable | None
    ) -> None:
        """Overwrite season partitions with the rows staged by :meth:`draft`, or clear them.

        This is a metadata-only operation, so a multi-season draft can be applied incrementally.
        """
        table = self._stored(name)
        if staged and not staged.definition.is_laid_out_like(table.definition):
            raise ConflictingEdit(
                f"Table {name} has been redefined since the draft was written."
            )
        old_partitions = table.in_seasons(seasons)
        new_partitions = staged and staged.in_seasons(seasons)
        self._define(
            name,
            table.definition,
            table.replacing_parts(old_partitions, new_partitions),
        )

    def insert(
        self, name: str, df: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows without reading or rewriting existing data, and return them as stored.

        Column names and types must match the table's. If the table has an identity column, any
        incoming index is reassigned: sorted by the extra ``order_by`` columns, or in input order.
        """
        table = self._stored(name)
        if (start_index := table.definition.next_index) is not None:
            df = with_row_index(df.drop(INDEX), order_by, start_index)
        staged = table.written(_conform_to_table(name, table, df.drop(*order_by)))
        self._define(name, table.definition, table.replacing_files([], staged))
        return staged.rows()

    def update(
        self,
        name: str,
        condition: Column | str,
        assignments: Mapping[str, Column | str],
        alias: str | None = None,
    ) -> int:
        """Update the rows where the condition is true, and return the matched row count.

        Assignments see the row's old values. They and the condition may query any table, and refer
        to this one by ``alias`` or its name. Only files containing a matched row are rewritten.
        """
        table = self._stored(name)
        new_values = table.assigned(assignments)
        update_exprs = {
            column: F.when(F.col(_SELECTED_COLUMN), new_value).otherwise(
                F.col(quoted(column))
            )
            for column, new_value in new_values.items()
        }
        may_change = _may_differ(table.rows(), new_values)
        return self._edit_where(
            name,
            table,
            condition,
            alias,
            lambda df: df.withColumns(update_exprs),
            may_change,
        )

    def delete(
        self, name: str, condition: Column | str, alias: str | None = None
    ) -> int:
        """Like :meth:`update`, but delete the rows. Rows where the condition is null are kept."""
        table = self._stored(name)
        is_retained = ~F.col(_SELECTED_COLUMN)
        return self._edit_where(
            name, table, condition, alias, lambda df: df.where(is_retained), F.lit(True)
        )

    def merge(self, name: str, source_df: DataFrame, merge_spec: Merge) -> MergeCounts:
        """Merge a source into a table, applying updates, deletes and inserts in one edit.

        A target row may match several source rows only if at most one modifies it, or all of the
        modifications are deletes. Only files containing a changed row are rewritten.
        """
        table = self._stored(name)
        definition, counts = execute_merge(
            table, source_df, merge_spec, self.as_current
        )
        self._define(name, table.definition, definition)
        return counts

    def truncate(self, name: str) -> None:
        """Remove all rows of a table, keeping its schema."""
        table = self._stored(name)
        self._define(name, table.definition, table.replacing_parts(table, None))

    def delete_matching(self, name: str, keys: DataFrame) -> int:
        """Delete the rows that match ``keys`` (see :meth:`rows_matching`) and return the count."""
        return self.rewrite(name, keys, lambda df: anti_join(df, keys))

    def upsert(self, name: str, keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows that match ``keys`` with ``df``, creating the table if needed.

        Keys match as in :meth:`rows_matching`, and new keys trigger no rewrite. The operation is
        idempotent if every row of ``df`` matches a key.
        """

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            return anti_join(existing_df, keys).unionByName(df)

        if name in self:
            _conform_to_table(name, self._stored(name), df)
            self.rewrite(name, keys, apply_upsert)
        else:
            self.replace(name, df)

    def rewrite(self, name: str, keys: DataFrame, transform: Change) -> int:
        """Apply ``transform`` to all rows of the files that contain a matching key.

        Its output replaces those files and may include rows of any season. Return the number of
        rows that matched.
        """
        table = self._stored(name)
        files = count_rows_per_file(table.located_matching(keys))
        staged = table.written(transform(table.rows_in(files)))
        self._define(name, table.definition, table.replacing_files(files, staged))
        return sum(files.values())

    def rewrite_matching(self, name: str, keys: DataFrame, transform: Change) -> int:
        """Like :meth:`rewrite`, for a transform that leaves unmatched rows unchanged.

        ``transform`` receives only some unmatched rows; the rest are copied without a shuffle.
        """
        table = self._stored(name)
        files = count_rows_per_file(table.located_matching(keys))
        staged = table.rewritten(files, keys, transform)
        self._define(name, table.definition, table.replacing_files(files, staged))
        return sum(files.values())

    def rewrite_all(self, name: str, transform: Change) -> None:
        """Like :meth:`rewrite` for all rows. Unlike :meth:`replace`, it keeps column defaults."""
        table = self._stored(name)
        staged = table.written(transform(table.rows_in_splits()))
        self._define(name, table.definition, table.replacing_parts(table, staged))

    def combine_small_files(
        self, name: str, threshold_bytes: int = _SMALL_FILE_BYTES
    ) -> int:
        """Compact the small files that inserts leave in a bucket, and return the number compacted.

        The data is unchanged, and larger files are never opened.
        """
        table = self._stored(name)
        if files := table.small_files(threshold_bytes):
            staged = table.written(table.rows_in(files))
            self._define(name, table.definition, table.replacing_files(files, staged))
        return len(files)

    def create(self, name: str, columns: Sequence[ColumnDefinition]) -> None:
        """Create an empty table."""
        self.require_free(name)
        columns = self.catalog.checked(columns)
        self._define(
            name, None, TableDefinition.new(name, columns, self.buckets, numbered=False)
        )

    def create_view(self, name: str, query: str, columns: Sequence[str] = ()) -> None:
        """Create a persistent view, which remains available when the database is reopened."""
        self.require_free(name)
        view = ViewDefinition(query, tuple(columns))
        with naming_lock:
            namespace = self._namespace()
            namespace.show({**self.definitions(), name: view})
            if name in namespace.broken_views:
                raise namespace.broken_views[name]
            self._define(name, None, view)

    def set_columns(self, name: str, columns: Sequence[ColumnDefinition]) -> None:
        """Alter a table's schema: add, drop or rename columns, or change their defaults.

        Data is only rewritten if a partition or bucket column is dropped.
        """
        table = self._stored(name)
        old_definition, columns = table.definition, self.catalog.checked(columns)
        for column in columns:
            backfill_is_null = (column.backfill or "NULL").startswith(
                ("NULL", "CAST(NULL")
            )
            if column.required and not column.stored_as and backfill_is_null:
                raise ValueError(
                    f"The new column {column.name} needs a default, to be NOT NULL."
                )
        new_definition = old_definition.with_columns(columns)
        if not new_definition.fits_layout:
            select_exprs = [
                (
                    F.col(quoted(old_definition.name_of(column_def.stored_as)))
                    if column_def.stored_as
                    else F.expr(column_def.backfill or "NULL")
                )
                for column_def in columns
            ]
            df = (
                table.rows()
                .select(*select_exprs)
                .toDF(*[column_def.name for column_def in columns])
            )
            new_definition = self._filled(
                name, columns, df, new_definition.next_index is not None
            )
        self._define(name, table.definition, new_definition)

    def add_constraint(
        self, name: str, constraint_name: str, constraint: Constraint
    ) -> None:
        """Add a constraint that is enforced at this commit and every later one."""
        table = self.definition(name)
        constraint_name = constraint_name.lower()
        if constraint_name in table.constraints:
            raise ValueError(
                f"Table {name} already has a constraint {constraint_name}."
            )
        if (
            isinstance(constraint, Unique)
            and constraint.primary
            and table.primary_key()
        ):
            raise ValueError(f"Table {name} already has a primary key.")
        constraints = {**table.constraints, constraint_name: constraint}
        self._define(name, table, replace(table, constraints=constraints))

    def drop_constraint(self, name: str, constraint_name: str) -> None:
        """Remove a constraint from a table."""
        table = self.definition(name)
        constraints = dict(table.constraints)
        if not constraints.pop(constraint_name.lower(), None):
            raise KeyError(f"Table {name} has no constraint {constraint_name}.")
        self._define(name, table, replace(table, constraints=constraints))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table or view."""
        self.require_free(new_name)
        definition = self._meaning(name)
        self.submit(
            Edit.of(
                {name: definition, new_name: None}, {name: None, new_name: definition}
            )
        )

    def drop(self, name: str) -> None:
        """Drop a view, or a table and its data."""
        self._define(name, self._meaning(name), None)

    def require_free(self, name: str) -> None:
        """Raise an error if the name is invalid or already used by a table or view."""
        if validate_name(name) in self:
            raise ValueError(
                f"There already is a table or view {name} at {self.location}."
            )

    def _edit_where(
        self,
        name: str,
        table: StoredTable,
        condition: Column | str,
        alias: str | None,
        transform: Change,
        may_change: Column,
    ) -> int:
        """Apply a conditional update or delete, and return the matched row count.

        Spark plans a subquery as a join, which would shuffle every row with all its columns. An
        edit with a subquery therefore first locates the changed rows using only the columns it
        references.
        """
        condition = expression(condition).cast("boolean")

        def apply_transform(df: DataFrame) -> DataFrame:
            with self.as_current():
                flagged_df = df.alias(alias or name).withColumn(
                    _SELECTED_COLUMN, condition.eqNullSafe(True)
                )
                return transform(flagged_df).drop(_SELECTED_COLUMN)

        with self.as_current():
            matched_df = table.located().alias(alias or name).where(condition)
            locators_df = select_row_locators(matched_df, may_change)
        if has_repeatable_subquery(locators_df):
            with scratch.temporary_folder(self.spark, "edit") as folder:
                locators_df = scratch.materialize(locators_df, folder)
                files, matched_count = (
                    table.files_marked(locators_df),
                    locators_df.count(),
                )
                staged = (
                    table.rewritten(files, locators_df, apply_transform)
                    if files
                    else None
                )
        else:
            files = count_rows_per_file(matched_df)
            matched_count = sum(files.values())
            staged = (
                table.written(apply_transform(table.rows_in(files))) if files else None
            )
        if files:
            self._define(name, table.definition, table.replacing_files(files, staged))
        return matched_count

    def _filled(
        self,
        name: str,
        columns: Iterable[ColumnDefinition],
        df: DataFrame,
        numbered: bool,
    ) -> TableDefinition:
        definition = TableDefinition.new(
            validate_name(name), columns, self.buckets, numbered
        )
        if old_definition := get_table_definitions(self.definitions()).get(name):
            definition = replace(definition, constraints=old_definition.constraints)
        empty_table = StoredTable(self.catalog, definition)
        return empty_table.replacing_files([], empty_table.written(df))

    def _define(
        self, name: str, old: Definition | None, new: Definition | None
    ) -> None:
        if new != old:
            self.submit(Edit.of({name: old}, {name: new}))

    def _meaning(self, name: str) -> Definition:
        if definition := self.definitions().get(name):
            return definition
        raise KeyError(f"There is no table or view {name} at {self.location}.")

    def _stored(self, name: str) -> StoredTable:
        return StoredTable(self.catalog, self.definition(name))

    def _namespace(self) -> Namespace:
        """Return the refreshed SQL namespace, created lazily as most transactions never need it."""
        with naming_lock:
            definitions = self.definitions()
            self._names = self._names or Namespace(self.catalog, self.name)
            self._names.show(definitions)
            return self._names


def validate_name(name: str) -> str:
    """Validate and return a table, view or database name."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores."
        )
    return name


def _may_differ(df: DataFrame, new_values: Mapping[str, Column]) -> Column:
    """Build a predicate that is false only for rows known to hold the new values already."""
    dtypes, may_change = dict(df.dtypes), F.lit(False)
    for name, new_value in new_values.items():
        old_value = F.col(quoted(name))
        is_exact = re.fullmatch(_EXACT_TYPES, dtypes[name])
        may_change |= (
            ~new_value.eqNullSafe(old_value)
            if is_exact
            else new_value.isNotNull() | old_value.isNotNull()
        )
    return may_change


def _conform_to_table(name: str, table: StoredTable, df: DataFrame) -> DataFrame:
    table_df = table.rows()
    if sorted(table_df.dtypes) != sorted(df.dtypes):
        expected_schema = table_df.schema.simpleString()
        actual_schema = df.schema.simpleString()
        raise ValueError(f"Table {name} holds {expected_schema}, not {actual_schema}.")
    return df
