"""Encode and decode seasons as partition values.

Spark reads both an empty value and ``__HIVE_DEFAULT_PARTITION__`` back as null. Seasons that are
empty or start with ``_`` are escaped with a marker prefix, as are those that start with the marker.
"""

SEASON = "season"
_PARTITION_MARKER = "~"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def season_partition_expr(season_expr: str) -> str:
    """Return SQL that encodes a season, given as a SQL expression, as a partition value."""
    return f"IF(left({season_expr}, 1) IN ('', '_', '{_PARTITION_MARKER}'), '{_PARTITION_MARKER}' || {season_expr}, {season_expr})"


def from_folder(value_expr: str) -> str:
    """Return SQL that decodes a partition value; the inverse of :func:`season_partition_expr`."""
    return f"IF(startswith({value_expr}, '{_PARTITION_MARKER}'), substr({value_expr}, 2), {value_expr})"


def parse_season_partition(value: str) -> str | None:
    """Decode a partition value to its season, or None for the null partition."""
    return None if value == _NULL_PARTITION else value.removeprefix(_PARTITION_MARKER)
