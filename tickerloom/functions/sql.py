"""Helpers for building SQL expressions and applying them to DataFrames."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: bool | int | float | str | date | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return str(int(value))
        case float():
            return f"{float(value)!r}D"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression from field names and SQL expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg`` or ``select``, aliased by their keyword names."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
