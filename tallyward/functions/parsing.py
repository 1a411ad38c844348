"""Lenient parsing of raw strings: unparseable values become null instead of failing the load.

Spark's built-in casts are too permissive (``2024`` as a date, ``1.5d`` as a number), so each is guarded by a
regex. The regex costs several times more than the cast, so common values take a fast path with cheaper checks.
Leading and trailing ASCII whitespace is ignored. Results do not depend on ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)\d{4}[-/]\d\d?[-/]\d\d?(?:[ T]\d\d:\d\d(?::\d\d)?)?"
NUMBER_PATTERN = (
    r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))|(?i:nan)"
)

# Adding exactly 0.5 would round the largest double below 0.5 up to 1.
_ALMOST_HALF = math.nextafter(0.5, 0)


def parse_date(text: Column | str) -> Column:
    """Parse a year-month-day date separated by ``-`` or ``/``. A trailing time component is ignored."""
    value = _as_column(text)
    has_iso_dashes = (
        (F.octet_length(value) == 10)
        & (F.instr(value, "-") == 5)
        & (F.substring(value, 8, 1) == "-")
    )
    return (
        F.when(has_iso_dashes & _has_digit_boundaries(value), value)
        .when(
            _matches_format(value, DATE_PATTERN),
            F.replace(value, F.lit("/"), F.lit("-")),
        )
        .try_cast("date")
    )


def parse_number(text: Column | str) -> Column:
    """Parse an ASCII decimal, ``NaN`` or infinity. Values with thousands separators or units become null."""
    value = _as_column(text)
    return F.when(
        _has_digit_boundaries(value) | _matches_format(value, NUMBER_PATTERN), value
    ).try_cast("double")


def parse_integer(text: Column | str) -> Column:
    """Parse a number and round half away from zero. Return null if it does not fit in a 32-bit integer."""
    number = parse_number(text)
    # Offset the value and let the cast truncate. Spark's built-in rounding would allocate a decimal per value.
    return (number + F.signum(number) * _ALMOST_HALF).try_cast("int")


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _has_digit_boundaries(text: Column) -> Column:
    """Check that the text starts with 1-9 and ends in a digit, ruling out the prefixes and suffixes casts accept."""
    return (text >= "1") & (text < ":") & F.substring(text, -1, 1).between("0", "9")


def _matches_format(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+(?:{pattern})\s*+\z")
