"""Helpers for building Spark SQL identifiers, literals and expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote a SQL string literal, escaping ``$`` as Spark substitutes ``${...}`` even in literals."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def expression(value: Column | str) -> Column:
    """Convert a SQL expression string to a Column; return an existing Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value
