"""Detect rate feed outages from ``fetches`` counts by ``fetched_at`` timestamp and ``usable`` flag.

Timestamps are grouped into buckets (``slot``) as wide as the maximum allowed gap. An outage cannot fit inside one
bucket, so only each bucket's first and last usable fetch can bound one, and the date range limits the rows to sort.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.values import total

MAX_FETCH_GAP = timedelta(days=4)

_BUCKET_MICROS = MAX_FETCH_GAP // timedelta(microseconds=1)


def find_outages(fetches: DataFrame) -> DataFrame:
    """Return gaps between usable fetches that exceed ``MAX_FETCH_GAP``, with the failed fetch count for each."""
    next_good_at = F.lead("first_good_at").over(Window.orderBy("slot"))
    gaps = _usable_fetch_spans(fetches).select(
        "last_good_at", next_good_at.alias("next_good_at")
    )
    outages = gaps.filter(
        F.unix_micros("next_good_at") - F.unix_micros("last_good_at") > _BUCKET_MICROS
    )
    # Small enough to broadcast: at most two rows per bucket.
    outage_buckets = outages.withColumn(
        "slot",
        F.explode(
            F.sequence(_time_bucket("last_good_at"), _time_bucket("next_good_at"))
        ),
    )
    failed_fetches = (
        fetches.filter(~F.col("usable"))
        .withColumn("slot", _time_bucket("fetched_at"))
        .join(F.broadcast(outage_buckets), "slot")
        .filter(
            (F.col("last_good_at") < F.col("fetched_at"))
            & (F.col("fetched_at") < F.col("next_good_at"))
        )
    )
    return (
        outages.unionByName(
            failed_fetches.select(*outages.columns, "fetches"), allowMissingColumns=True
        )
        .groupBy(*outages.columns)
        .agg(total("fetches").alias("failed_fetches"))
    )


def telling_fetches(fetches: DataFrame) -> DataFrame:
    """Drop fetches between two usable ones in the same bucket. No later data can make them part of an outage."""
    is_within_span = (F.col("first_good_at") < F.col("fetched_at")) & (
        F.col("fetched_at") < F.col("last_good_at")
    )
    # Small enough to broadcast: one row per bucket.
    spans = F.broadcast(_usable_fetch_spans(fetches))
    return (
        fetches.join(
            spans,
            (_time_bucket("fetched_at") == F.col("slot")) & is_within_span,
            "left_anti",
        )
        .groupBy("fetched_at", "usable")
        .agg(F.sum("fetches").alias("fetches"))
    )


def _usable_fetch_spans(fetches: DataFrame) -> DataFrame:
    return (
        fetches.filter("usable")
        .groupBy(_time_bucket("fetched_at").alias("slot"))
        .agg(
            F.min("fetched_at").alias("first_good_at"),
            F.max("fetched_at").alias("last_good_at"),
        )
    )


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(
        F.unix_micros(timestamp_col).cast("decimal(20)") / _BUCKET_MICROS
    ).cast("long")
