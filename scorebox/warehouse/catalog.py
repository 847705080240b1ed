"""Register a database's tables and views in the Spark catalog.

A table's files are registered as partitions of a bucketed table in an internal backing database.
Partition paths come from the table definitions, so no partition discovery is needed. Users query a
view over the active parts and files, which also applies the current column names and order.
"""

import hashlib
import posixpath
import threading
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from scorebox.functions.sql_text import literal, quoted
from scorebox.operators.parallel import for_each_concurrently
from scorebox.sources import filesystem
from scorebox.sources.season_folders import from_folder
from scorebox.warehouse.definitions import (
    PART,
    ColumnDefinition,
    Definition,
    Definitions,
    TableDefinition,
    format_column_ddl,
    parse_partition_value,
    get_table_definitions,
    make_unique_name,
)

# A row's file path in the format used by table definitions. Filtering on it enables file pruning.
FILE_PATH_EXPR = (
    "url_decode(replace(substring_index(_metadata.file_path, '/', -3), '+', '%2B'))"
)
# Guards shared state: the current database is session-wide and the catalog is application-wide.
naming_lock = threading.RLock()


def sql_in_list(expression: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if there are no values."""
    return (
        f"{expression} IN ({', '.join(map(literal, sorted(values)))})"
        if values
        else "false"
    )


class Catalog:
    """The backing database that holds the bucketed tables for one location."""

    def __init__(self, spark: SparkSession, location: str, name: str) -> None:
        self.spark = spark
        self.location = location
        self._name = name
        self._known_parts: dict[str, set[str]] = {}
        _create_database(spark, name, location)

    def path(self, name: str) -> str:
        """Return the full path of a folder, part or file in the database."""
        return posixpath.join(self.location, name)

    def query(
        self,
        table: TableDefinition,
        conditions: Sequence[str] = (),
        extra_columns: Sequence[str] = (),
    ) -> str:
        """Build a SQL query for the table's rows that match the conditions, plus extra columns."""
        column_exprs = {
            column.name: quoted(column.stored_as) for column in table.columns
        }
        if season_column := table.name_of(table.division):
            column_exprs[season_column] = from_folder(column_exprs[season_column])
        columns = [
            *[f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()],
            *extra_columns,
        ]
        conditions = [sql_in_list(PART, table.parts), *conditions]
        if removed_files := [file for files in table.parts.values() for file in files]:
            # Spark re-evaluates this per row; testing the file name first short-circuits most rows.
            file_name_filter = sql_in_list(
                "_metadata.file_name", set(map(posixpath.basename, removed_files))
            )
            conditions.append(
                f"NOT ({file_name_filter} AND {sql_in_list(FILE_PATH_EXPR, removed_files)})"
            )
        backing_table = self._registered(table)
        return f"SELECT {', '.join(columns)} FROM {backing_table} WHERE {' AND '.join(conditions)}"

    @contextmanager
    def writable(self, table: TableDefinition, folder: str) -> Iterator[str]:
        """Yield a staging table with the same layout at a new folder, so Spark validates writes."""
        with self._temporary(_build_table_ddl(table, [table.division], folder)) as name:
            yield name

    @contextmanager
    def stand_in(self, columns: Sequence[ColumnDefinition]) -> Iterator[str]:
        """Yield an empty placeholder table with these columns and defaults, for SQL resolution."""
        columns_ddl = ", ".join(
            format_column_ddl(column.name, column.type, column.default)
            for column in columns
        )
        placeholder_location = literal(self.path(make_unique_name("_nothing")))
        with self._temporary(
            f"({columns_ddl}) USING parquet LOCATION {placeholder_location}"
        ) as name:
            yield name

    def checked(self, columns: Sequence[ColumnDefinition]) -> list[ColumnDefinition]:
        """Validate the columns with Spark and resolve the backfill value of each new column."""
        if not columns:
            raise ValueError("A table needs at least one column.")
        with self.stand_in(columns) as name:
            backfill_values = [
                field.metadata.get("EXISTS_DEFAULT")
                for field in self.spark.table(name).schema
            ]
        return [
            column if column.stored_as else replace(column, backfill=value)
            for column, value in zip(columns, backfill_values, strict=True)
        ]

    @contextmanager
    def _temporary(self, table_ddl: str) -> Iterator[str]:
        """Create a table and drop it on exit. It is external, so its files are preserved."""
        name = f"{self._name}.{make_unique_name('_temporary')}"
        self.spark.sql(f"CREATE TABLE {name} {table_ddl}")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _registered(self, table: TableDefinition) -> str:
        """Register the backing table and any missing partitions, and return its name.

        All versions of a table with the same physical columns share one catalog entry.
        """
        table_ddl = _build_table_ddl(
            table, [PART, table.division], self.path(table.identity)
        )
        digest = hashlib.sha256(table_ddl.encode()).hexdigest()[:8]
        name = f"{self._name}.{table.identity}_{digest}"
        if name not in self._known_parts:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {table_ddl}")
        registered_parts = self._known_parts.setdefault(name, set())
        if missing_parts := table.parts.keys() - registered_parts:
            partitions_ddl = " ".join(
                f"PARTITION ({PART} = {literal(part)},"
                f" {table.division} = {literal(parse_partition_value(part))})"
                f" LOCATION {literal(self.path(part))}"
                for part in missing_parts
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions_ddl}")
            registered_parts |= missing_parts
        return name


class Namespace:
    """A catalog database that exposes tables and views to SQL by name."""

    def __init__(self, catalog: Catalog, name: str) -> None:
        self._catalog = catalog
        self._spark = catalog.spark
        self._name = name
        self._shown: Definitions = {}
        self.broken_views: dict[str, AnalysisException] = {}
        _create_database(self._spark, name, catalog.location)

    def show(self, definitions: Definitions) -> None:
        """Sync the namespace's tables and views with the definitions."""
        with naming_lock:
            old_tables = get_table_definitions(self._shown)
            tables = get_table_definitions(definitions)
            schema_changed = _get_schema_signatures(
                self._shown
            ) != _get_schema_signatures(definitions)
            if schema_changed:
                for name in self._shown.keys() - tables.keys():
                    self._spark.sql(f"DROP VIEW IF EXISTS {self._name}.{quoted(name)}")
            if changed_names := [
                name for name in tables if tables[name] != old_tables.get(name)
            ]:
                for_each_concurrently(
                    self._spark,
                    changed_names,
                    lambda table_name: self._add(table_name, tables[table_name]),
                )
            if schema_changed:
                with self.as_current():
                    self._add_views(
                        {
                            name: definition
                            for name, definition in definitions.items()
                            if name not in tables
                        }
                    )
            self._shown = definitions

    @contextmanager
    def as_current(self) -> Iterator[None]:
        """Temporarily make this the current database, so unqualified SQL names resolve to it."""
        with naming_lock:
            previous_database = self._spark.catalog.currentDatabase()
            self._spark.catalog.setCurrentDatabase(self._name)
            try:
                yield
            finally:
                self._spark.catalog.setCurrentDatabase(previous_database)

    def drop(self) -> None:
        """Drop a transaction-scoped namespace. It contains only views."""
        self._spark.sql(f"DROP DATABASE {self._name} CASCADE")

    def _add(self, name: str, definition: Definition) -> None:
        is_table = isinstance(definition, TableDefinition)
        column_list = definition.heading()
        query = self._catalog.query(definition) if is_table else definition.query
        view_spec = f"{self._name}.{quoted(name)} {column_list and f'({column_list})'}"
        self._spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def _add_views(self, views: Definitions) -> None:
        """Create the views, retrying failures because a view may depend on one defined later."""
        self.broken_views = {}
        for name, definition in views.items():
            try:
                self._add(name, definition)
            except AnalysisException as error:
                self.broken_views[name] = error
        if 0 < len(self.broken_views) < len(views):
            self._add_views({name: views[name] for name in self.broken_views})


def _get_schema_signatures(definitions: Definitions) -> dict:
    """Return the view definitions and table columns that determine view resolution and schemas."""
    return {
        **definitions,
        **{
            name: table.columns
            for name, table in get_table_definitions(definitions).items()
        },
    }


def _create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in its own empty folder, so dropping it cannot delete table data."""
    folder = posixpath.join(location, "_catalog", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {literal(folder)}")
    registered_location = unquote(spark.catalog.getDatabase(name).locationUri)
    if filesystem.qualify_path(spark, registered_location) != folder:
        raise ValueError(
            f"The name {name} is taken by a database at {registered_location}."
        )


def _build_table_ddl(
    table: TableDefinition, partition_columns: Sequence[str], folder: str
) -> str:
    data_columns = [
        column for column in table.columns if column.stored_as != table.division
    ]
    columns_ddl = ", ".join(
        format_column_ddl(column.stored_as, column.type, column.backfill)
        for column in data_columns
    )
    partitions_ddl = ", ".join(
        format_column_ddl(name, "STRING") for name in partition_columns
    )
    key = table.bucket_key
    buckets_ddl = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.buckets} BUCKETS"
        if key
        else ""
    )
    return (
        f"({columns_ddl}) USING parquet PARTITIONED BY ({partitions_ddl}) {buckets_ddl}"
        f" LOCATION {literal(folder)}"
    )
