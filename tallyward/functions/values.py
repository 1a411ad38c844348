"""Null-aware arithmetic, dates and sort keys."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null."""
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null so they do not propagate through aggregates."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(column) < math.inf, column)


def total(value: Column | str) -> Column:
    """Sum the values, returning zero instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def approx_most_frequent(value: Column, k: int, max_items_tracked: int) -> Column:
    """Estimate the ``k`` most frequent values with a fixed-size sketch, as structs of ``item`` and ``count``."""
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Build a SQL ``IN`` predicate. ``isin`` would make several JVM calls for each of hundreds of dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"`{column}` IN ({date_literals})") if dates else F.lit(False)


def format_prefixed_id(number: Column, prefix: str, width: int) -> Column:
    """Format zero-padded IDs like ``H000001``. Numbers longer than ``width`` are not truncated."""
    digits = number.cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def nulls_last(keys: Sequence[Column | str]) -> list[Column]:
    """Return ascending sort keys with nulls last. Spark defaults to nulls first."""
    return [F.asc_nulls_last(key) for key in keys]
