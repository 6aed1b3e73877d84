"""Quote and escape identifiers and literals for use in SQL strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def sql_literals(values: Iterable[str | int]) -> str:
    """Format values as comma-separated literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def map_lookup(key: str, mapping: Mapping[str | int, str | int]) -> str:
    """Look up ``key`` in a small constant map, returning null if it is missing."""
    return f"try_element_at(map({sql_literals(part for entry in mapping.items() for part in entry)}), {key})"


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expr) for expr in exprs]
