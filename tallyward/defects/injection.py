"""Inject defects into sampled rows of any keyed table of string columns, and record them in a manifest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.parsing import parse_integer
from tallyward.functions.text import null_if_empty, trimmed
from tallyward.operators.sampling import DEFAULT_SEED, sample_distinct_keys
from tallyward.operators.skew import lookup_join

# Maps the current value and the key's 1-based position in the sample (``pick_no``) to the corrupted value.
Corruption = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Defect:
    """A defect that corrupts ``column`` in every row of ``count`` keys, or in an added duplicate of each if ``on_copy``."""

    name: str
    count: int
    column: str
    corrupt: Corruption
    on_copy: bool = False
    caught_by: str | None = None


def removed(value: Column, pick_no: Column) -> Column:
    return F.lit(None)


def upper_cased(value: Column, pick_no: Column) -> Column:
    return F.upper(value)


def shouted_and_padded(value: Column, pick_no: Column) -> Column:
    return F.concat(F.lit("  "), F.upper(value), F.lit(" "))


def negated(value: Column, pick_no: Column) -> Column:
    """Parse the value as an integer and negate it. Unparseable values are left unchanged."""
    return F.coalesce((-parse_integer(value).cast("long")).cast("string"), value)


def replace_with(*values: str) -> Corruption:
    """Return a corruption that cycles through the given replacement values."""
    return lambda value, pick_no: F.get(
        F.lit(list(values)), (pick_no - 1) % len(values)
    )


def swap_values(first: str, second: str) -> Corruption:
    """Return a corruption that swaps two values. Any other value becomes null."""
    return lambda value, pick_no: F.when(value == first, second).when(
        value == second, first
    )


def sample_defect_keys(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample keys independently per defect and return a manifest of ``defect``, ``defect_key`` and ``pick_no``."""
    sample_sizes = {defect.name: defect.count for defect in defects}
    return sample_distinct_keys(
        df, null_if_empty(trimmed(key)), sample_sizes, seed
    ).toDF("defect", "defect_key", "pick_no")


def inject_defects(
    df: DataFrame, key: str, defects: Sequence[Defect], seed: int = DEFAULT_SEED
) -> tuple[DataFrame, DataFrame]:
    """Return the corrupted DataFrame and its defect manifest. All other values are left unchanged.

    Defects are applied in order in a single pass, so an added duplicate inherits the defects listed before it.
    """
    manifest = sample_defect_keys(df, key, defects, seed)
    defects_by_key = manifest.groupBy(F.col("defect_key").alias("_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("defect", "pick_no"))).alias(
            "_picks"
        )
    )
    corrupted_df = lookup_join(
        df.withColumn("_key", trimmed(key)), defects_by_key, ["_key"]
    )
    for defect in defects:
        pick_no = F.try_element_at("_picks", F.lit(defect.name))
        value = F.col(defect.column)
        should_corrupt = pick_no.isNotNull()
        if defect.on_copy:
            copy_flags = F.when(should_corrupt, F.lit([False, True])).otherwise(
                F.lit([False])
            )
            corrupted_df = corrupted_df.withColumn("_is_copy", F.explode(copy_flags))
            should_corrupt = F.col("_is_copy")
        corrupted_df = corrupted_df.withColumn(
            defect.column,
            F.when(should_corrupt, defect.corrupt(value, pick_no)).otherwise(value),
        )
    return corrupted_df.select(*df.columns), manifest
