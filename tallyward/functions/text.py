"""Column expressions for cleaning and normalising strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def trimmed(text: Column | str) -> Column:
    """Strip space separators from both ends. All-space text becomes empty, not null."""
    # Fast path: plain trim is several times faster and sufficient for ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def as_code(text: Column | str) -> Column:
    """Normalise a ticker, currency or postal code by trimming and upper-casing it."""
    return F.upper(trimmed(text))


def as_email(text: Column | str) -> Column:
    """Normalise an email address by trimming and lower-casing it. Blank values become null."""
    return F.lower(null_if_empty(trimmed(text)))


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null or empty after trimming. Never returns null."""
    return F.coalesce(trimmed(text) == "", F.lit(True))


def matches(text: Column | str, pattern: str) -> Column:
    """Return true if the regex matches the entire text, including any trailing newline. Null input returns false."""
    return F.coalesce(F.rlike(text, F.lit(rf"\A(?:{pattern})\z")), F.lit(False))


def count_quotes(text: Column | str) -> Column:
    """Count the double quotes in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))


def join_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
