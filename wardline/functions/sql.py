"""Helpers for composing Spark SQL expressions.

Expressions are passed as strings because parsing a string takes a single JVM call, whereas building
the same expression tree from `Column` operators takes one call per node.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate over string literals. It evaluates to null if `expr` is null."""
    in_list = ", ".join(map(literal, values))
    return f"({expr} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with `OR`. The result is never null, and is false if there are no conditions."""
    return f"coalesce({' OR '.join(f'({condition})' for condition in conditions) or 'false'}, false)"


def map_literals(expr: str, mapping: Mapping[str, str]) -> str:
    """Build a `CASE` expression that looks up `expr` in a small static mapping. Unmapped values become null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expr} {branches} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg` from `name="expression"` arguments."""
    return [F.expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]
