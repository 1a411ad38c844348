"""Structured Streaming sinks that write to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyward.session import STATE_SETTINGS
from tallyward.sources.warehouse import Warehouse


def create_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Create a writer that calls ``write_batch`` on each micro-batch.

    The checkpoint is stored in the warehouse because it is only valid together with the tables the query wrote.
    """
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{table}")
        .foreachBatch(write_batch)
    )


def create_upsert_writer(
    aggregate_df: DataFrame, warehouse: Warehouse, table: str, key: str
) -> DataStreamWriter:
    """Create a writer that upserts the changed rows of an aggregate with one row per ``key``.

    Spark keeps state on the heap by default, so this configures a disk-backed state store unless one is already set.
    """
    conf = aggregate_df.sparkSession.conf
    for setting, value in STATE_SETTINGS.items():
        if conf.get(setting, None) is None:
            conf.set(setting, value)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        warehouse.upsert_batch(table, batch_id, updates_df, key)

    return create_foreach_batch_writer(
        aggregate_df, warehouse, table, write_batch, "update"
    )


def update_running_aggregate(
    warehouse: Warehouse,
    table: str,
    batch_id: int,
    df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the micro-batch ``df`` into a running aggregate using ``aggregate_fn`` and return the result.

    Batches alternate between two tables, so a replayed batch can still read the previous batch's aggregate.
    """
    if batch_id > 0:
        df = df.unionByName(warehouse.read(f"{table}_{(batch_id - 1) % 2}"))
    return warehouse.replace(f"{table}_{batch_id % 2}", aggregate_fn(df))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
