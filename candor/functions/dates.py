"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "january february march april may june july august september october november december".split()

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_quarter(timestamp: Column) -> Column:
    """Return the calendar quarter in UTC, e.g. ``2016Q3``."""
    date = utc_date(timestamp)
    return F.concat(
        F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string")
    )


def written_month(month_name: Column, year: Column) -> Column:
    """Format a full or three-letter English month and a four-digit year as ``YYYY-MM``, or ``unknown`` if invalid."""
    month_names = F.lit([name for month in MONTHS for name in (month, month[:3])])
    month = F.ceil(F.array_position(month_names, F.lower(month_name)) / 2)
    year_month = F.concat(
        year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )
    return F.when(year.between(1000, 9999) & (month > 0), year_month).otherwise(
        "unknown"
    )
