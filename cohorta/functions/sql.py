"""Helpers for building Spark SQL identifiers, literals and expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format a double literal that round-trips to exactly ``value``."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(items)})"


def double_array(values: Iterable[float]) -> str:
    """Build an array of double literals without losing precision."""
    return array(map(double, values))


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(string, values))


def lookup(key: str, mapping: Mapping[str | int, str | int]) -> str:
    """Build a ``CASE`` expression that looks up ``key`` in ``mapping``, returning null if there is no match."""
    return f"CASE {key} {' '.join(f'WHEN {value} THEN {result}' for value, result in mapping.items())} END"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased ``Column`` per keyword, for methods such as ``agg`` that don't accept expression strings."""
    return [
        F.expr(f"{expression} AS {column(name)}")
        for name, expression in expressions.items()
    ]


def select_list_with_overrides(
    names: Iterable[str], overrides: Mapping[str, str]
) -> list[str]:
    """Build a select list of the named columns, replacing those in ``overrides`` with the given expressions."""
    return [
        f"{overrides[name]} AS {column(name)}" if name in overrides else column(name)
        for name in names
    ]


def evaluate_once(**expressions: str) -> str:
    """Project one column per keyword, evaluating each only once per row. Use at most once per select list.

    Predicate pushdown inlines projected expressions into the filter, so a parsing expression would run again for every
    reference. Spark doesn't push these filters below a generator, even one that yields a single row.
    """
    fields = ", ".join(
        f"{string(name)}, {expression}" for name, expression in expressions.items()
    )
    return f"inline(array(named_struct({fields})))"
