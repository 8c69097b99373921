"""Helpers that evaluate an expensive expression once, preventing the optimizer from inlining it at every use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Return ``value`` as a separate column that downstream filters read instead of recomputing."""
    return F.explode(F.array(value))
