"""Reshaping operators for unioning DataFrames and replicating rows."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times. The count is expected to be at least 1."""
    return df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), num_copies.cast("int")))
    ).drop("_copy")
