"""Column helpers that prevent name collisions between input columns and an operator's intermediate columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would produce collisions at 10^12 texts."""
    return F.unhex(F.md5(text))


def pack_row(df: DataFrame, **intermediate_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``intermediate_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in intermediate_cols.items()],
    )


def unpack_row(
    df: DataFrame, columns: Sequence[str], results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpack ``columns`` from the ``row`` struct and add ``results``, overwriting columns of the same name."""
    result_cols = {
        name.lower(): value.alias(name) for name, value in (results or {}).items()
    }
    unpacked_cols = [
        result_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in columns
    ]
    return df.select(*unpacked_cols, *result_cols.values())
