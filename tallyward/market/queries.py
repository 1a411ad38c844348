"""Predefined price and exchange rate reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.market import prices, rates
from tallyward.operators import ordering, timeseries
from tallyward.plans.models import LazyModels
from tallyward.plans.staging import typed_rates
from tallyward.sources.feed import USD_CAD_SERIES
from tallyward.sources.inputs import read_documents, read_input
from tallyward.sources.scratch import materialize


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each price series and of the FX rate series."""
    models = LazyModels(spark, data_dir)
    price_dates = models.stg_prices.filter(
        F.col("price_date").isNotNull() & F.col("close_price").isNotNull()
    ).select(
        F.lit("prices").alias("source"),
        F.col("ticker").alias("series"),
        F.col("price_date").alias("day"),
    )
    fx_dates = typed_rates(models.input("raw_fx_usdcad")).select(
        F.lit("fx"), F.lit(USD_CAD_SERIES), "rate_date"
    )
    return timeseries.summarize_series(
        price_dates.union(fx_dates), "day", ["source", "series"]
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine per ticker, from its first close through one week after its last."""
    return timeseries.date_spine(
        _daily_closes(spark, data_dir), "price_date", ["ticker"]
    )


def calendar_gap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ticker's closing prices to its date spine, flagging missing days and leaving their prices null."""
    return timeseries.reindex_daily(
        _daily_closes(spark, data_dir), "price_date", ["ticker"]
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's date spine with both the published and the forward-filled closing price."""
    daily_prices = materialize(calendar_gap_join(spark, data_dir))
    return ordering.forward_fill(
        daily_prices, F.col("close_price"), ["price_date"], "last_close", by=["ticker"]
    )


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily price by compounding log returns from its start price."""
    return prices.fund_prices(read_input(spark, data_dir, "fund_returns"))


def price_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a closing price for every ticker and day, forward-filling gaps and flagging the filled values."""
    return prices.filled_prices(LazyModels(spark, data_dir).stg_prices)


def price_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's runs of consecutive trading days without a valid closing price."""
    models = LazyModels(spark, data_dir)
    return prices.gap_runs(models.stg_prices, models.stg_fx)


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale prices: runs of five or more identical consecutive closes."""
    return prices.stale_runs(LazyModels(spark, data_dir).stg_prices)


def price_jump_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price jumps that are outliers relative to recent volatility, such as decimal point errors and splits."""
    return prices.jump_outliers(LazyModels(spark, data_dir).stg_prices)


def price_return_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's normal range of daily returns, as bounds for a plausibility check."""
    return prices.return_bounds(LazyModels(spark, data_dir).stg_prices)


def fx_all_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily, forward-filled series for every currency pair in the stored feed payloads."""
    return rates.fill_all_series(read_documents(spark, data_dir, "fx_payloads"))


def fx_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the feed's revisions to previously published rates."""
    return rates.find_revisions(read_documents(spark, data_dir, "fx_payloads"))


def fx_staleness_by_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holdings whose latest published rate is more than four days old on their as-of date."""
    models = LazyModels(spark, data_dir)
    return rates.holdings_on_stale_rates(models.stg_holdings, models.stg_fx)


def _daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.daily_closes(LazyModels(spark, data_dir).stg_prices)
