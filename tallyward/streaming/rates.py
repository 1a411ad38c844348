"""Streaming jobs that process FX rate feed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyward.market.outages import find_outages, telling_fetches
from tallyward.operators.timeseries import fill_daily
from tallyward.sources import feed
from tallyward.sources.warehouse import Warehouse
from tallyward.streaming.sink import (
    update_running_aggregate,
    create_foreach_batch_writer,
)

LATEST_RATES_TABLE = "core.fx_latest"
FETCHES_TABLE = "dq.feed_fetches"
OUTAGES_TABLE = "dq.feed_outages"


def maintain_rates(payloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that updates the daily USD/CAD series. Late-arriving payloads never overwrite newer ones.

    The state holds one rate per published day. The series is forward-filled from it after each micro-batch,
    so a revised rate also corrects the days filled from it.
    """

    def write_batch(rates_df: DataFrame, batch_id: int) -> None:
        daily_df = fill_daily(rates_df, "rate_date")
        warehouse.replace(
            LATEST_RATES_TABLE,
            daily_df.select("rate_date", "usd_cad", "is_carried_forward", "payload_id"),
        )

    return create_foreach_batch_writer(
        feed.get_latest_daily_rates(feed.flatten_with_dates(payloads)),
        warehouse,
        LATEST_RATES_TABLE,
        write_batch,
        "complete",
    )


def watch_outages(payloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that updates the feed outages table. Late data can shorten, split or remove any past outage.

    The state kept between micro-batches holds only fetches that could still bound an outage or fall within one.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.replace(
            OUTAGES_TABLE,
            find_outages(
                update_running_aggregate(
                    warehouse, FETCHES_TABLE, batch_id, batch_df, telling_fetches
                )
            ),
        )

    fetches_df = feed.with_usable_flag(payloads).select(
        "fetched_at", "usable", F.lit(1).cast("long").alias("fetches")
    )
    return create_foreach_batch_writer(
        fetches_df, warehouse, OUTAGES_TABLE, write_batch
    )
