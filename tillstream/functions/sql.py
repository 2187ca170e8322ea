"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for use in ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | date | datetime) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{(value if value.tzinfo else value.replace(tzinfo=UTC)).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape $ because Spark substitutes ${name} variables before parsing, even inside string literals.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str | date]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"
