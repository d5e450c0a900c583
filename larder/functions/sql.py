"""Helpers for building Spark SQL expressions.

Expressions are composed as SQL strings so that a large expression reaches the JVM in one call, whereas
the Column API needs several calls per operator.
"""

import math
import re
from collections.abc import Iterable
from numbers import Integral, Real

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: object) -> str:
    """Convert a Python string, number, ``None`` or sequence of these to an exact SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Also escape braces to prevent Spark's variable substitution of ${name}.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, Integral):
        return str(value)
    if isinstance(value, Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return f"array({', '.join(literal(item) for item in value)})"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def case_when(rules: Iterable[tuple[str, str]], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first matching ``(condition, label)`` rule."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in rules
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def rows_of(records: Iterable[dict[str, str]]) -> str:
    """Build an ``inline`` generator that expands each input row into one row per record of named expressions."""
    structs = (
        ", ".join(f"{sql} AS {quoted(name)}" for name, sql in record.items())
        for record in records
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def evaluate_once(expression: str) -> str:
    """Wrap an expression in a single-row generator so that a filter on its result does not re-evaluate it."""
    return f"explode(array({expression}))"
