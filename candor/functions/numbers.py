"""Numeric parsing for text files, and handling of null and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"-?\d+"
DECIMAL = r"-?\d+(?:\.\d+)?(?:[eE][-+]?\d+)?"


def is_finite(number: Column) -> Column:
    """Return whether the number is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def finite_or_zero(number: Column) -> Column:
    return F.when(is_finite(number), number).otherwise(0.0)


def parse_number(text: Column, data_type: str) -> Column:
    """Strictly parse ``text`` as an int, bigint or double, returning null if it is malformed or out of range.

    A plain cast would also accept surrounding whitespace, a plus sign, ``NaN`` and ``1d``.
    """
    if data_type == "double":
        return F.when(
            text.rlike(rf"\A{DECIMAL}\z"), finite_or_null(text.try_cast(data_type))
        )
    return F.when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast(data_type))
