"""Helpers for building aliased columns and window clauses from SQL strings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build columns for `select` or `agg`, e.g. `agg(*aliased_columns(lines="count(*)"))`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def column_map(**expressions: str) -> dict[str, Column]:
    """Build a name-to-column mapping, e.g. `withColumns(column_map(day="to_date(invoice_date)"))`."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def over(partition_keys: Sequence[str], order_by: str = "") -> str:
    """Build an OVER clause. `order_by` may end with a window frame specification."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)}" if partition_keys else ""
    )
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause})"


def double(value: float) -> str:
    """Return a SQL double literal that Spark parses without loss of precision."""
    return f"({float(value)!r}D)"


def array_expr(expressions: Iterable[object]) -> str:
    """Build a SQL array from expressions or integers."""
    return f"array({', '.join(map(str, expressions))})"


def words(values: Iterable[str]) -> str:
    """Format values such as category names as comma-separated string literals, without escaping."""
    return ", ".join(f"'{value}'" for value in values)
