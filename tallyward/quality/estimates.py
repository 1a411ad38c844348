"""Approximate statistics for large deliveries, using sketches and samples of fixed size or cost."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import is_finite
from tallyward.operators.sampling import DEFAULT_SEED, sample_file_rows
from tallyward.plans.core import with_orphan_flag
from tallyward.plans.staging import stg_holdings
from tallyward.quality.checks import standard_checks

# Holding checks that can be evaluated before pricing.
INGESTION_CHECKS = (
    "holding_currency_consistent",
    "holding_quantity_positive",
    "holding_client_fk",
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
SKETCH_MERGES = 1_000


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return all values with a relative frequency of at least ``min_share``, and none below ``min_share / 2``.

    Uses a single pass with one frequent-items sketch per column. The sketch error is below ``0.1 * min_share``,
    so a threshold of ``0.75 * min_share`` satisfies both guarantees. Per-task sketches are merged in two stages
    because a large table produces too many for a single task to merge.
    """
    top_k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(40 / min_share))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(column).cast("string"), max_items_tracked
        ).alias(column)
        for column in columns
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    top_items = F.call_function("approx_top_k_estimate", merged_sketch, top_k)
    return (
        df.withColumn("_merge", F.spark_partition_id() % SKETCH_MERGES)
        .groupBy("_merge")
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_items.alias("top"), F.sum("_rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
        )
    )


def value_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate holding value quantiles per month and declared currency, to detect drift and set range bounds."""
    value_column = "market_value_cad"
    quantiles = F.percentile_approx(value_column, [0.01, 0.5, 0.99], QUANTILE_ACCURACY)
    return (
        fact.filter(is_finite(value_column))
        .groupBy(F.trunc("as_of_date", "month").alias("month_start"), "currency")
        .agg(
            F.count("*").alias("holdings"),
            F.min(value_column).alias("min_cad"),
            quantiles[0].alias("p01_cad"),
            quantiles[1].alias("p50_cad"),
            quantiles[2].alias("p99_cad"),
            F.max(value_column).alias("max_cad"),
        )
    )


def sampled_failure_rates(
    raw_holdings_df: DataFrame,
    clients_df: DataFrame,
    today: date,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate ingestion check failure rates for a Parquet delivery, cleaning and joining only a sample."""
    sample_df = with_orphan_flag(
        stg_holdings(sample_file_rows(raw_holdings_df, fraction, seed)), clients_df
    )
    failure_rates = [
        F.avg(check.rule.fails(today).cast("int")).alias(check.name)
        for check in standard_checks(*INGESTION_CHECKS)
    ]
    return (
        sample_df.agg(F.count("*").alias("sampled_rows"), *failure_rates)
        .withColumn("total_rows", raw_holdings_df.groupBy().count().scalar())
        .unpivot(
            ["total_rows", "sampled_rows"],
            list(INGESTION_CHECKS),
            "check_name",
            "estimated_rate",
        )
        .select("check_name", "total_rows", "sampled_rows", "estimated_rate")
    )
