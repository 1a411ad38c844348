"""Exchange rates: forward-filling feed series, detecting revisions, and finding holdings with stale rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import is_finite
from tallyward.operators.ordering import with_row_number, with_lookback_columns
from tallyward.operators.timeseries import fill_daily, join_calendar
from tallyward.sources import feed
from tallyward.sources.scratch import materialize

MAX_RATE_AGE_DAYS = 4


def get_published_days(rates: DataFrame) -> DataFrame:
    """Return the distinct dates in a filled series whose rate was published rather than carried forward."""
    return rates.filter(~F.col("is_carried_forward")).select("rate_date").distinct()


def fill_all_series(payloads: DataFrame) -> DataFrame:
    """Build a daily, forward-filled series of the latest published rates for every currency pair in the feed."""
    latest_rates = feed.get_latest_daily_rates(
        feed.flatten_all_series(payloads), "rate", by=("series",)
    )
    return fill_daily(latest_rates, "rate_date", ["series"]).select(
        "series", "rate_date", "rate", "is_carried_forward"
    )


def find_revisions(payloads: DataFrame) -> DataFrame:
    """Return each published rate that differs from the previous one published for the same date.

    Both ordering operators scan their input more than once, so it is materialized to avoid reparsing the payloads.
    """
    rates = materialize(feed.flatten_with_dates(payloads, rate="new_rate")).filter(
        is_finite("new_rate")
    )
    with_previous_rate = with_lookback_columns(
        rates,
        ["rate_date"],
        feed.PUBLICATION_ORDER,
        lambda window: {"old_rate": F.lag("new_rate").over(window)},
        reach=1,
    )
    revisions = materialize(
        with_previous_rate.filter(F.col("old_rate") != F.col("new_rate"))
    )
    return with_row_number(
        revisions, feed.PUBLICATION_ORDER, "revision_no", by=["rate_date"]
    ).select(
        "rate_date",
        "revision_no",
        "payload_id",
        "entry_no",
        "fetched_at",
        "old_rate",
        "new_rate",
    )


def holdings_on_stale_rates(
    holdings: DataFrame, rates: DataFrame, max_age_days: int = MAX_RATE_AGE_DAYS
) -> DataFrame:
    """Find holdings whose as-of rate is older than ``max_age_days``, including those dated after the series ends."""
    published_days = get_published_days(rates)
    calendar = fill_daily(published_days, "rate_date", horizon=0).withColumnRenamed(
        "rate_date", "as_of_date"
    )
    max_rate_date = published_days.agg(F.max("rate_date")).scalar()
    last_published = F.coalesce(
        "source_date", F.when(F.col("as_of_date") > max_rate_date, max_rate_date)
    )
    return (
        join_calendar(holdings, calendar, "as_of_date", "left")
        .select(
            "holding_id",
            "currency",
            "as_of_date",
            last_published.alias("last_published"),
        )
        .withColumn("age_days", F.datediff("as_of_date", "last_published"))
        .filter(F.col("age_days") > max_age_days)
    )
