"""Shared helpers for the holdings models: the holdout split, summary statistics and metrics reporting."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import is_finite
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MEDIAN_ACCURACY = 500


def is_held_out(holding_id: Column) -> Column:
    """Return true for the 20% of IDs in the holdout set. Rows with the same ID are always in the same split."""
    return F.right(holding_id, F.lit(1)).isin("0", "5")


def positive_or_null(value: Column) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_finite(value) & (value > 0), value)


def approx_median(value: Column) -> Column:
    """Approximate the median with a bounded-size sketch, so hot keys need no extra memory."""
    return F.percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def unit_cost() -> Column:
    """Return a holding's absolute book value per share, or null unless the result is finite and positive."""
    return positive_or_null(
        F.try_divide(F.abs("book_value"), F.abs(F.col("quantity").cast("double")))
    )


def compute_median_closes(prices: DataFrame) -> DataFrame:
    """Compute each ticker's median close price, which is robust to misplaced decimal points."""
    return prices.groupBy("ticker").agg(
        approx_median(positive_or_null(F.col("close_price"))).alias("typical_close")
    )


def report_model_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> None:
    """Write holdout metrics to the ``<model_name>_quality`` table and log them."""
    log.info(
        "%s: %s",
        model_name,
        warehouse.replace(f"{model_name}_quality", metrics_df).first().asDict(),
    )
