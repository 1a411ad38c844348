"""Incrementally update the client dimension from a stream of client records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyward.plans.core import deduplicate_clients
from tallyward.plans.staging import clean_clients
from tallyward.sources.warehouse import Warehouse
from tallyward.streaming.sink import create_upsert_writer

STREAMED_CLIENTS_TABLE = "core.dim_client_stream"


def maintain_clients(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the highest-ranked record and a running record count per client ID in ``STREAMED_CLIENTS_TABLE``.

    Deduplication is a stateful aggregation, so each micro-batch upserts only the IDs it contains.
    """
    deduplicated_df = deduplicate_clients(
        clean_clients(raw), F.count("*").alias("records_seen")
    )
    return create_upsert_writer(
        deduplicated_df, warehouse, STREAMED_CLIENTS_TABLE, "client_id"
    )
