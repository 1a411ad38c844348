"""Price series: daily closes, gaps, stale quotes and return outliers.

The calculations build on ``daily_closes``, which has one row per ticker and day. Each per-ticker window partition
is therefore bounded by the number of calendar days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.values import is_finite
from tallyward.market.rates import get_published_days
from tallyward.operators.timeseries import (
    HORIZON_DAYS,
    explode_date_range,
    fill_daily,
    join_calendar,
    with_cumulative_growth,
)

# Below this standard deviation a series is treated as constant, since a z-score would only measure rounding error.
MIN_DEVIATION = 1e-6


def _ticker_date_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("price_date")


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return the maximum finite, positive close per ticker and day."""
    valid_close = F.when(
        is_finite("close_price") & (F.col("close_price") > 0), F.col("close_price")
    )
    closes = prices.groupBy("ticker", "price_date").agg(
        F.max(valid_close).alias("close_price")
    )
    return closes.dropna()


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return daily closes with ``previous_close`` and ``log_return``, excluding each ticker's first close."""
    return (
        daily_closes(prices)
        .withColumn("previous_close", F.lag("close_price").over(_ticker_date_window()))
        .where(F.col("previous_close").isNotNull())
        # The ratio of two finite closes may overflow or underflow; the difference of their logarithms cannot.
        .withColumn("log_return", F.log("close_price") - F.log("previous_close"))
    )


def filled_prices(prices: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forward-fill closes for every ticker and calendar day, flagging the filled rows."""
    return fill_daily(daily_closes(prices), "price_date", ["ticker"], horizon)


def fund_prices(returns: DataFrame) -> DataFrame:
    """Reconstruct prices for funds that report only log returns. Rounding to cents does not affect later days."""
    deduplicated = returns.dropna(subset=["ticker", "price_date"]).distinct()
    growth_df = with_cumulative_growth(
        deduplicated,
        "log_return",
        "price_date",
        ["ticker"],
        "growth",
        keys_from=returns,
    )
    close = F.round(F.col("start_price") * F.col("growth"), 2)
    return growth_df.select(
        "price_date", "ticker", close.alias("close_price"), "currency"
    )


def gap_runs(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Find each ticker's runs of consecutive trading days without a close. A trading day has a published rate.

    Only dates between consecutive closes are exploded, limited to the date range covered by ``rates``.
    """
    trading_days = get_published_days(rates).select(
        F.col("rate_date").alias("day"),
        F.row_number().over(Window.orderBy("rate_date")).alias("day_no"),
    )
    closes = daily_closes(prices).withColumn(
        "next_date", F.lead("price_date").over(_ticker_date_window())
    )
    first_day, last_day = (
        trading_days.agg(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    gaps = closes.dropna(subset="next_date").select(
        "ticker",
        F.greatest(F.date_add("price_date", 1), first_day).alias("first"),
        F.least(F.date_sub("next_date", 1), F.coalesce(last_day, "price_date")).alias(
            "last"
        ),
    )
    missing_days = explode_date_range(gaps, F.col("first"), F.col("last"), "day")
    # Gaps and islands: the trading day number minus the row number among missing days is constant within a run.
    run_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy("ticker").orderBy("day_no")
    )
    return (
        join_calendar(missing_days, trading_days, "day")
        .select("ticker", "day", run_id.alias("run"))
        .groupBy("ticker", "run")
        .agg(
            F.min("day").alias("gap_start"),
            F.max("day").alias("gap_end"),
            F.count("*").alias("missing_days"),
        )
        .drop("run")
    )


def stale_runs(prices: DataFrame, min_days: int = 5) -> DataFrame:
    """Find stale quotes: runs of at least ``min_days`` identical closes. Days without a close do not end a run."""
    price_changed = ~F.col("close_price").eqNullSafe(
        F.lag("close_price").over(_ticker_date_window())
    )
    return (
        daily_closes(prices)
        .withColumn("moved", price_changed)
        .withColumn("run", F.count_if("moved").over(_ticker_date_window()))
        .groupBy("ticker", "run")
        .agg(
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            F.count("*").alias("priced_days"),
            F.max("close_price").alias("close_price"),
        )
        .where(F.col("priced_days") >= min_days)
        .drop("run")
    )


def jump_outliers(prices: DataFrame, lookback: int = 20, max_z: float = 5) -> DataFrame:
    """Find closes whose return has an absolute z-score above ``max_z`` against the prior ``lookback`` returns."""
    lookback_window = _ticker_date_window().rowsBetween(-lookback, -1)
    stddev = F.stddev_samp("log_return").over(lookback_window)
    has_baseline = (F.count("log_return").over(lookback_window) == lookback) & (
        stddev > MIN_DEVIATION
    )
    z_score = F.when(
        has_baseline,
        F.try_divide(
            F.col("log_return") - F.avg("log_return").over(lookback_window), stddev
        ),
    )
    return (
        daily_returns(prices)
        .withColumn("z_score", z_score)
        .where(F.abs("z_score") > max_z)
    )


def return_bounds(prices: DataFrame, width: float = 4) -> DataFrame:
    """Estimate each ticker's normal range of daily returns by sigma clipping until no outliers remain.

    A ticker has at most one return per day, so the iterations run within a task instead of as separate Spark jobs.
    """
    min_stddev = MIN_DEVIATION

    # Defined locally so that it is pickled by value and executors do not need this package installed.
    @F.pandas_udf("kept_count bigint, rounds int, mean double, volatility double")
    def sigma_clip(series: pd.Series) -> pd.DataFrame:
        results = []
        for returns in series:
            iterations = 0
            while True:
                mean, stddev = returns.mean(), returns.std(ddof=1)
                is_outlier = np.abs(returns - mean) > width * stddev
                if stddev < min_stddev or not is_outlier.any():
                    break
                returns = returns[~is_outlier]
                iterations = iterations + 1
            results.append((len(returns), iterations, mean, stddev))
        return pd.DataFrame(
            results, columns=["kept_count", "rounds", "mean", "volatility"]
        )

    ticker_returns = (
        daily_returns(prices)
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list("log_return")).alias("returns"))
    )
    clipped = ticker_returns.where(F.size("returns") >= 2).withColumn(
        "clipped", sigma_clip("returns")
    )
    margin = width * F.col("clipped.volatility")
    return clipped.select(
        "ticker",
        F.size("returns").cast("long").alias("return_count"),
        "clipped.kept_count",
        "clipped.rounds",
        "clipped.volatility",
        (F.col("clipped.mean") - margin).alias("lower_bound"),
        (F.col("clipped.mean") + margin).alias("upper_bound"),
    )
