"""Parse JSON against a declared schema and report the paths of schema violations.

``from_json`` alone is too permissive for validation: it ignores content after the first object
and coerces any value in a string field to a string. Reading a field as VARIANT preserves its
JSON type, at about twice the cost.

The checks are generated from the schema. They take a SQL expression for the value to check.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = "body_digest"

# Matches the start of a number, boolean, array or object that was coerced to a string.
_NON_STRING_PATTERN = r"^([-0-9\[{]|true$|false$)"


def parse(text: Column, schema: StructType) -> Column:
    """Parse JSON text into the wrapper struct expected by :func:`extract_single_object`.

    The text is parsed as the middle element of an array, between two sentinels. These contain the
    text's own SHA-256, so the input cannot forge them. Anything other than a single value causes
    a syntax error, an extra element or a missing sentinel.
    """
    entry_schema = StructType([*schema, StructField(_SENTINEL_FIELD, StringType())])
    wrapper_schema = (
        StructType()
        .add("entries", ArrayType(entry_schema))
        .add("corrupt", StringType())
    )
    template = f'{{"entries":[{{"{_SENTINEL_FIELD}":"%1$s"}},%2$s,{{"{_SENTINEL_FIELD}":"%1$s"}}]}}'
    return F.from_json(
        F.format_string(template, F.sha2(text, 256), text),
        wrapper_schema,
        _STANDARD_JSON,
    )


def extract_single_object(parsed_column: str, text: Column) -> Column:
    """Extract the object from :func:`parse`; null unless the text is one object matching the schema."""
    sentinels = F.col(f"{parsed_column}.entries.{_SENTINEL_FIELD}")
    sentinels_match = (F.get(sentinels, 0) == F.sha2(text, 256)) & (
        F.get(sentinels, 2) == F.get(sentinels, 0)
    )
    is_well_formed = (
        F.isnull(f"{parsed_column}.corrupt")
        & (F.array_size(sentinels) == 3)
        & sentinels_match
    )
    return F.when(is_well_formed, F.get(f"{parsed_column}.entries", 1))


def to_variant_schema(data_type: DataType) -> DataType:
    """Recursively replace string and date types with VARIANT, for :func:`first_mistyped_path`."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, to_variant_schema(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_variant_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, to_variant_schema(data_type.valueType))
    return VariantType() if isinstance(data_type, (StringType, DateType)) else data_type


def first_mistyped_path(
    value_sql: str, field: StructField, text_or_int_fields: Collection[str] = ()
) -> Column:
    """Return the path of the first mistyped string or date field in a value parsed with variants.

    Fields in ``text_or_int_fields`` also accept integers. Dates must be formatted as yyyy-MM-dd.
    """

    def build_mistyped_condition(node_sql: str, node_field: StructField) -> str | None:
        if isinstance(node_field.dataType, DateType):
            string_sql = f"CAST({node_sql} AS STRING)"
            return (
                f"NOT {string_sql} <=> CAST(TRY_CAST({string_sql} AS DATE) AS STRING)"
            )
        if isinstance(node_field.dataType, StringType):
            extra_types = ", 'BIGINT'" if node_field.name in text_or_int_fields else ""
            return (
                f"schema_of_variant({node_sql}) NOT IN ('STRING', 'VOID'{extra_types})"
            )
        return None

    return _build_validation_sql(value_sql, field, build_mistyped_condition).full_path(
        field.name
    )


def may_be_mistyped(value_sql: str, field: StructField) -> Column:
    """Return whether any string in a value parsed without variants may be a coerced non-string."""

    def build_coercion_condition(node_sql: str, node_field: StructField) -> str | None:
        is_string = isinstance(node_field.dataType, StringType)
        return f"{node_sql} RLIKE r'{_NON_STRING_PATTERN}'" if is_string else None

    return F.expr(
        _build_validation_sql(value_sql, field, build_coercion_condition).found
    )


def first_missing(value_sql: str, field: StructField) -> Column:
    """Return the path of the first missing NOT NULL field. Null array elements lack every field."""

    def build_missing_condition(node_sql: str, node_field: StructField) -> str | None:
        return None if node_field.nullable else f"{node_sql} IS NULL"

    return _build_validation_sql(value_sql, field, build_missing_condition).full_path(
        field.name
    )


def normalize_map_entries(map_sql: str) -> Column:
    """Deduplicate map keys, keeping the last value as most JSON parsers do, then drop null values."""
    later_keys = f"slice(map_keys({map_sql}), place + 2, size({map_sql}))"
    keep_condition = (
        f"entry.value IS NOT NULL AND NOT array_contains({later_keys}, entry.key)"
    )
    return F.expr(
        f"map_from_entries(filter(map_entries({map_sql}), (entry, place) -> {keep_condition}))"
    )


class _ValidationSql(NamedTuple):
    """A SQL predicate that detects violations, and costlier SQL for the path of the first one."""

    found: str
    path: str

    def full_path(self, root: str) -> Column:
        return F.expr(f"IF({self.found}, concat('{root}', {self.path}), NULL)")


def _build_validation_sql(
    value_sql: str,
    field: StructField,
    build_condition: Callable[[str, StructField], str | None],
) -> _ValidationSql | None:
    """Build SQL to check a value and all its nested values; return None if no condition applies."""
    data_type, checks = field.dataType, []
    if condition := build_condition(value_sql, field):
        checks.append(_ValidationSql(condition, f"IF({condition}, '', NULL)"))
    if isinstance(data_type, StructType):
        for child in data_type:
            if child_check := _build_validation_sql(
                f"{value_sql}.`{child.name}`", child, build_condition
            ):
                checks.append(
                    _ValidationSql(
                        child_check.found,
                        f"concat('.{child.name}', {child_check.path})",
                    )
                )
    elif isinstance(data_type, (ArrayType, MapType)):
        is_array = isinstance(data_type, ArrayType)
        elements = value_sql if is_array else f"map_values({value_sql})"
        element = f"in_{field.name}"
        element_type = data_type.elementType if is_array else data_type.valueType
        if child_check := _build_validation_sql(
            element, StructField(element, element_type), build_condition
        ):
            violation_sql = f"exists({elements}, {element} -> {child_check.found})"
            paths = f"transform({elements}, ({element}, at) -> concat('[', at, ']', {child_check.path}))"
            checks.append(
                _ValidationSql(violation_sql, f"get(array_compact({paths}), 0)")
            )
    if not checks:
        return None
    violation_sql, paths = zip(*checks)
    return _ValidationSql(" OR ".join(violation_sql), f"coalesce({', '.join(paths)})")
