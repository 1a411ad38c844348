"""Registry of streaming jobs that run against warehouse tables built by the nightly load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.streaming import DataStreamWriter

from tallyward.plans.models import DIM_CLIENT, STG_FX, STG_PRICES
from tallyward.sources.inputs import stream_folder
from tallyward.sources.warehouse import Warehouse
from tallyward.streaming import clients, holdings, rates


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``define`` takes a stream with the schema of the ``source`` input table, a warehouse and the ``lookups`` tables.
    """

    source: str
    define: Callable[..., DataStreamWriter]
    lookups: tuple[str, ...] = ()

    def writer(self, warehouse: Warehouse, source_dir: str) -> DataStreamWriter:
        """Build the job's stream writer for the Parquet files in ``source_dir``.

        Restart the query after a load replaces its lookup tables.
        """
        stream_df = stream_folder(warehouse.spark, source_dir, self.source)
        return self.define(stream_df, warehouse, *map(warehouse.read, self.lookups))


STREAM_JOBS = {
    "landing": StreamJob("csv_files", holdings.land_files),
    "valuation": StreamJob(
        "raw_holdings", holdings.value_holdings, (STG_FX, STG_PRICES, DIM_CLIENT)
    ),
    "flag-counts": StreamJob("raw_holdings", holdings.count_flags, (DIM_CLIENT,)),
    "repeated-ids": StreamJob("raw_holdings", holdings.track_repeated_ids),
    "clients": StreamJob("raw_clients", clients.maintain_clients),
    "rates": StreamJob("fx_payloads", rates.maintain_rates),
    "outages": StreamJob("fx_payloads", rates.watch_outages),
}
