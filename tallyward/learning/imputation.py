"""Imputation of missing book values from the most comparable holdings with known values."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import clamp
from tallyward.learning.common import (
    is_held_out,
    approx_median,
    positive_or_null,
    report_model_metrics,
    compute_median_closes,
    unit_cost,
)
from tallyward.operators.skew import lookup_join
from tallyward.session import run_in_parallel
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

MODEL = "ml.book_value"
POSITION_TABLE = f"{MODEL}_by_position"
TICKER_TABLE = f"{MODEL}_by_ticker"

POSITION_KEYS = ["client_id", "ticker", "quantity"]
ERROR_TOLERANCE = 0.25


def fit_book_values(
    warehouse: Warehouse, train_df: DataFrame, prices: DataFrame
) -> None:
    """Compute and save the mean book value per position, and the median unit cost and close price per ticker."""
    median_costs = train_df.groupBy("ticker").agg(
        approx_median(unit_cost()).alias("typical_cost")
    )
    tables = {
        POSITION_TABLE: train_df.groupBy(*POSITION_KEYS).agg(
            positive_or_null(F.avg("book_value")).alias("position_cost")
        ),
        TICKER_TABLE: median_costs.join(
            compute_median_closes(prices), "ticker", "full"
        ),
    }
    run_in_parallel(
        warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
    )


def estimate_book_values(warehouse: Warehouse, holdings: DataFrame) -> DataFrame:
    """Add ``estimated_book_value`` from the saved model, using the first available of:

    1. The mean book value of the same position on the client's other statements.
    2. The ticker's median unit cost.
    3. The ticker's median close price, scaled by the median cost-to-close ratio.
    4. The median unit cost across all tickers.
    """
    ticker_stats = warehouse.read(TICKER_TABLE)
    global_stats = ticker_stats.agg(
        approx_median(F.try_divide("typical_cost", "typical_close")),
        approx_median(F.col("typical_cost")),
    ).first()
    cost_to_close, global_median_cost = (
        F.lit(value).cast("double") for value in global_stats
    )
    cost_per_share = F.coalesce(
        "typical_cost", F.col("typical_close") * cost_to_close, global_median_cost
    )
    estimate = clamp(
        F.coalesce("position_cost", cost_per_share * F.col("quantity")),
        sys.float_info.min,
        sys.float_info.max,
    )
    joined_df = lookup_join(holdings, warehouse.read(POSITION_TABLE), POSITION_KEYS)
    joined_df = lookup_join(joined_df, ticker_stats, ["ticker"], keys_from=holdings)
    return joined_df.select(*holdings.columns, estimate.alias("estimated_book_value"))


def impute_book_values(
    warehouse: Warehouse, holdings: DataFrame, prices: DataFrame
) -> DataFrame:
    """Fit and save the model, then estimate missing book values, plus holdout values for evaluation.

    Estimates go in a separate column and never overwrite ``book_value``. ``is_imputed`` flags rows where
    it was missing.
    """
    eligible_df = materialize(
        holdings.select("holding_id", *POSITION_KEYS, "book_value")
    ).filter(
        F.col("holding_id").isNotNull()
        & F.col("ticker").isNotNull()
        & (F.col("quantity") > 0)
    )
    book_value = F.col("book_value")
    is_known = positive_or_null(book_value).isNotNull()
    is_holdout = is_held_out(F.col("holding_id"))
    fit_book_values(warehouse, eligible_df.filter(is_known & ~is_holdout), prices)

    scoring_df = eligible_df.filter(
        book_value.isNull() | (is_known & is_holdout)
    ).withColumn("is_imputed", book_value.isNull())
    estimates = materialize(
        estimate_book_values(warehouse, scoring_df).drop("client_id")
    )
    relative_error = F.abs(
        F.try_divide(F.col("estimated_book_value") - book_value, book_value)
    )
    metrics_df = estimates.filter(~F.col("is_imputed")).agg(
        F.count("*").alias("examples"),
        F.avg((relative_error <= ERROR_TOLERANCE).cast("int")).alias(
            "share_close_enough"
        ),
        approx_median(relative_error).alias("median_relative_error"),
    )
    report_model_metrics(warehouse, MODEL, metrics_df)
    return estimates
