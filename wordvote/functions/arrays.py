"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Without this, an expression referenced inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def constant_vector(values: Iterable[float]) -> Column:
    """Build a literal array of doubles, sent to the JVM in one call with no loss of precision."""
    literals = ", ".join(f"'{float(value)!r}'" for value in values)
    return F.expr(f"array({literals})").cast("array<double>")
