"""Catalog metadata for the tables and views in a database."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql.types import StructField, StructType

from scorebox.functions.sql_text import literal, quoted
from scorebox.keys import INDEX
from scorebox.sources.season_folders import SEASON, parse_season_partition

# Join and lookup keys. A table is bucketed by the first one present in its schema.
_BUCKET_KEYS = ("match_number", "identifier")
# Internal partition columns: the write directory name, and a placeholder if there is no season.
PART, _UNDIVIDED = "storage_part", "storage_rows"
_RESERVED_COLUMNS = (PART, _UNDIVIDED, "_metadata")
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def make_unique_name(prefix: str) -> str:
    """Append a random suffix to the prefix to make it unique."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class ColumnDefinition:
    """Column metadata. ``type``, ``default`` and ``backfill`` are SQL strings.

    ``stored_as`` is the immutable physical name, so renaming or dropping the column rewrites no
    data. Files written before the column was added are read with the ``backfill`` value.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    comment: str | None = None
    stored_as: str | None = None
    backfill: str | None = None

    @classmethod
    def of(cls, column: StructField) -> ColumnDefinition:
        """Create a nullable column definition with the field's name and type."""
        ddl = StructType([StructField("c", column.dataType)]).toNullable().toDDL()
        return cls(
            column.name,
            column.metadata.get(_DECLARED_TYPE_KEY) or ddl.removeprefix("c "),
        )


def format_column_ddl(name: str, data_type: str, default: str | None = None) -> str:
    """Format a column definition for a CREATE TABLE statement."""
    return f"{quoted(name)} {data_type}" + (f" DEFAULT {default}" if default else "")


@dataclass(frozen=True)
class Check:
    """A CHECK constraint: the row-level SQL ``condition`` must be true or null for every row."""

    condition: str


@dataclass(frozen=True)
class Unique:
    """A UNIQUE or PRIMARY KEY constraint.

    As in SQL, rows with a null key column are exempt, or rejected if the key is ``primary``. With
    ``nulls_equal``, keys are compared using null-safe equality, which match numbers require.
    """

    columns: Sequence[str]
    primary: bool = False
    nulls_equal: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "columns", _normalize_key_columns(self.columns))


@dataclass(frozen=True)
class ForeignKey:
    """A FOREIGN KEY constraint referencing ``parent_columns``, which default to ``columns``.

    Rows with a null key column are exempt, unless ``nulls_equal`` enables null-safe equality.
    """

    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] = ()
    nulls_equal: bool = False

    def __post_init__(self) -> None:
        child_key = _normalize_key_columns(self.columns)
        parent_key = _normalize_key_columns(self.parent_columns or self.columns)
        if len(child_key) != len(parent_key):
            raise ValueError("A foreign key has as many columns as it refers to.")
        object.__setattr__(self, "columns", child_key)
        object.__setattr__(self, "parent_columns", parent_key)


Constraint = Check | Unique | ForeignKey


def _normalize_key_columns(columns: Sequence[str]) -> tuple[str, ...]:
    if isinstance(columns, str) or not 0 < len(columns) == len(
        set(map(str.lower, columns))
    ):
        raise ValueError("A key is a list of one or more different columns.")
    return tuple(columns)


@dataclass(frozen=True)
class SummaryDefinition:
    """A summary table's aggregation and the database version it reflects.

    ``digest`` fingerprints the summary table's own schema and files as of its last refresh.
    """

    source: str
    keys: list[str]
    sums: dict[str, str]
    version: int
    digest: str = ""


@dataclass(frozen=True)
class TableDefinition:
    """A table snapshot: its schema, storage layout and data files.

    Each write creates a directory prefixed with ``identity``, with one partition subdirectory, or
    *part*, per season. ``parts`` maps each active part to its retired files.
    ``next_index`` is the maximum ``index`` plus one, if the table has an auto-increment index.
    """

    identity: str
    columns: tuple[ColumnDefinition, ...]
    division: str
    bucket_key: str | None
    buckets: int
    next_index: int | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    summary: SummaryDefinition | None = None
    constraints: dict[str, Constraint] = field(default_factory=dict)

    @classmethod
    def new(
        cls,
        name: str,
        columns: Iterable[ColumnDefinition],
        num_buckets: int,
        numbered: bool,
    ) -> TableDefinition:
        """Define an empty table. If ``numbered``, a leading BIGINT ``index`` auto-increments."""

        def get_physical_name(column: ColumnDefinition) -> str:
            return (
                make_unique_name("column")
                if column.name.lower() in _RESERVED_COLUMNS
                else column.name
            )

        stored_columns = tuple(
            replace(column, stored_as=get_physical_name(column), backfill=None)
            for column in columns
        )
        string_columns = [
            column.name for column in stored_columns if column.type == "STRING"
        ]
        has_index = [(column.name, column.type) for column in stored_columns[:1]] == [
            (INDEX, "BIGINT")
        ]
        return cls(
            identity=make_unique_name(name),
            columns=stored_columns,
            division=(
                SEASON
                if SEASON in string_columns and len(stored_columns) > 1
                else _UNDIVIDED
            ),
            bucket_key=next(
                (key for key in _BUCKET_KEYS if key in string_columns), None
            ),
            buckets=num_buckets,
            next_index=0 if numbered and has_index else None,
        )

    def column(self, name: str) -> ColumnDefinition:
        """Look up a column by name, ignoring case."""
        for column in self.columns:
            if column.name.lower() == name.lower():
                return column
        raise ValueError(f"The table has no column {name}.")

    def settable_columns(self) -> list[ColumnDefinition]:
        """Return all columns except an auto-increment index."""
        return [
            column
            for column in self.columns
            if column.name != INDEX or self.next_index is None
        ]

    def primary_key(self) -> Unique | None:
        """Return the primary key, if one is declared."""
        unique_keys = (
            constraint
            for constraint in self.constraints.values()
            if isinstance(constraint, Unique)
        )
        return next((key for key in unique_keys if key.primary), None)

    def name_of(self, physical_name: str | None) -> str | None:
        """Return the logical name of a physical column, or None if it is not in the schema."""
        return next(
            (
                column.name
                for column in self.columns
                if column.stored_as == physical_name
            ),
            None,
        )

    def with_columns(self, columns: Sequence[ColumnDefinition]) -> TableDefinition:
        """Return a copy with a new schema over the same files. New columns get unique physical names."""
        stored_columns = [
            replace(column, stored_as=column.stored_as or make_unique_name(column.name))
            for column in columns
        ]
        keeps_index = any(
            column.name == column.stored_as == INDEX for column in stored_columns
        )
        next_index = self.next_index if keeps_index else None
        return replace(self, columns=tuple(stored_columns), next_index=next_index)

    @property
    def fits_layout(self) -> bool:
        """Whether the schema retains its partition and bucket keys, and a non-partition column."""
        physical_names = {column.stored_as for column in self.columns}
        layout_keys = {self.division, self.bucket_key} - {_UNDIVIDED, None}
        return layout_keys <= physical_names and physical_names != {self.division}

    def is_laid_out_like(self, other: TableDefinition) -> bool:
        """Return whether both are snapshots of the same table with the same schema."""
        return (self.identity, self.columns) == (other.identity, other.columns)

    def seasons(self) -> dict[str | None, list[str]]:
        """Return the active parts grouped by season."""
        if self.division != SEASON:
            raise ValueError("The table is not divided by season.")
        parts_by_season = {}
        for part in self.parts:
            parts_by_season.setdefault(
                parse_season_partition(parse_partition_value(part)), []
            ).append(part)
        return parts_by_season

    def only(self, parts: Iterable[str]) -> TableDefinition:
        """Return a copy restricted to the given parts."""
        return replace(self, parts={part: self.parts[part] for part in parts})

    def heading(self) -> str:
        """Format the SQL column list, including comments, for a view of the table."""
        return ", ".join(
            quoted(column.name)
            + (f" COMMENT {literal(column.comment)}" if column.comment else "")
            for column in self.columns
        )


@dataclass(frozen=True)
class ViewDefinition:
    """A view's query and optional column aliases."""

    query: str
    columns: tuple[str, ...] = ()

    def heading(self) -> str:
        """Format the view's SQL column list, which may be empty."""
        return ", ".join(map(quoted, self.columns))


Definition = TableDefinition | ViewDefinition
Definitions = Mapping[str, Definition]


def parse_partition_value(part: str) -> str:
    """Extract the URL-decoded partition value from a part's path."""
    return unquote(part.partition("=")[2])


def to_json(definitions: Definitions) -> dict[str, Any]:
    """Convert definitions to a JSON-serializable dictionary."""
    return {name: asdict(definition) for name, definition in definitions.items()}


def from_json(serialized: dict[str, Any]) -> Definitions:
    """Deserialize definitions from the output of :func:`to_json`."""

    def parse_constraint(fields: dict[str, Any]) -> Constraint:
        constraint_cls = (
            Check
            if "condition" in fields
            else ForeignKey if "parent" in fields else Unique
        )
        return constraint_cls(**fields)

    def parse_definition(columns: list, **kwargs: Any) -> Definition:
        if "query" in kwargs:
            return ViewDefinition(columns=tuple(columns), **kwargs)
        if kwargs.get("summary"):
            kwargs["summary"] = SummaryDefinition(**kwargs["summary"])
        raw_constraints = kwargs.get("constraints", {})
        kwargs["constraints"] = {
            name: parse_constraint(fields) for name, fields in raw_constraints.items()
        }
        return TableDefinition(
            columns=tuple(ColumnDefinition(**fields) for fields in columns), **kwargs
        )

    return {name: parse_definition(**fields) for name, fields in serialized.items()}


def get_table_definitions(definitions: Definitions) -> dict[str, TableDefinition]:
    """Return the table definitions, excluding views."""
    return {
        name: definition
        for name, definition in definitions.items()
        if isinstance(definition, TableDefinition)
    }


def superseded(old: Definitions, new: Definitions) -> set[str]:
    """Return the parts and files referenced by the old definitions but not by the new ones."""
    old_retired = _get_retired_files(old)
    new_retired = _get_retired_files(new)
    common_parts = old_retired.keys() & new_retired.keys()
    return (old_retired.keys() - common_parts).union(
        *[new_retired[part] - old_retired[part] for part in common_parts]
    )


def filter_referenced_paths(paths: Iterable[str], definitions: Definitions) -> set[str]:
    """Return the given part and file paths that a table still references."""
    retired_files = _get_retired_files(definitions)

    def is_active_file(path: str) -> bool:
        part = posixpath.dirname(path)
        return part in retired_files and path not in retired_files[part]

    return {path for path in paths if path in retired_files or is_active_file(path)}


def _get_retired_files(definitions: Definitions) -> dict[str, set[str]]:
    """Map each active part to the files retired by every table that references it.

    A table restored under its old name shares parts with the renamed table.
    """
    retired_files = {}
    for table in get_table_definitions(definitions).values():
        for part, files in table.parts.items():
            retired_files[part] = set(files).intersection(
                retired_files.get(part, files)
            )
    return retired_files
