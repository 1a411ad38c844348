"""Streaming jobs for holdings ingestion, valuation and data quality monitoring."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyward.plans.core import Valuation, with_orphan_flag
from tallyward.plans.staging import stg_holdings, typed_holdings
from tallyward.sources.deliveries import (
    accepted_records,
    content_digest,
    filter_files_by_table,
    rejected_records,
)
from tallyward.sources.inputs import RAW_COLUMNS
from tallyward.sources.warehouse import BATCH_ID, Warehouse
from tallyward.streaming.sink import (
    update_running_aggregate,
    create_upsert_writer,
    create_foreach_batch_writer,
)

DELIVERED_HOLDINGS_TABLE = "raw.delivered_holdings"
REJECTS_TABLE = "raw.holding_rejects"
LANDED_FILES_TABLE = "raw.landed_holding_files"
STREAMED_FACT_TABLE = "core.fct_holding_stream"
RUNNING_FLAG_COUNTS_TABLE = "dq.holding_flags_running"
FLAG_COUNTS_TABLE = "dq.holding_flags"
DUPLICATE_IDS_TABLE = "dq.repeated_holding_ids"

_VERSION_COLUMNS = ["version_high", "version_low"]


def land_files(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest delivered holdings files, deduplicating by content across all micro-batches.

    Duplicates are detected using a table of content digests. ``dropDuplicates`` would shuffle the full text of
    every copy to a single task.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fall back to the file ID for null content, so each such file is quarantined rather than deduplicated.
        digest = F.coalesce(content_digest(), F.col("file_id").cast("string"))
        new_digests = batch_df.groupBy(digest.alias("digest")).agg(
            F.min("file_id").alias("file_id")
        )
        if batch_id > 0:
            seen_digests = warehouse.read(LANDED_FILES_TABLE).filter(
                F.col(BATCH_ID) < batch_id
            )
            new_digests = new_digests.join(seen_digests, "digest", "left_anti")
        landed_files = warehouse.put_batch(LANDED_FILES_TABLE, batch_id, new_digests)
        new_files = batch_df.join(
            landed_files.filter(F.col(BATCH_ID) == batch_id), "file_id", "left_semi"
        )
        warehouse.put_batch(
            DELIVERED_HOLDINGS_TABLE,
            batch_id,
            accepted_records(new_files, RAW_COLUMNS["holdings"]),
        )
        warehouse.put_batch(REJECTS_TABLE, batch_id, rejected_records(new_files))

    return create_foreach_batch_writer(
        filter_files_by_table(files, "holdings"),
        warehouse,
        DELIVERED_HOLDINGS_TABLE,
        process_batch,
    )


def value_holdings(
    raw: DataFrame,
    warehouse: Warehouse,
    rates: DataFrame,
    prices: DataFrame,
    clients: DataFrame,
) -> DataStreamWriter:
    """Append incoming holdings to a fact table using the same valuation model as the nightly load."""
    valuation = Valuation(rates, prices)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.put_batch(
            STREAMED_FACT_TABLE,
            batch_id,
            valuation.fact(stg_holdings(batch_df), clients),
        )

    return create_foreach_batch_writer(
        raw, warehouse, STREAMED_FACT_TABLE, process_batch
    )


def count_flags(
    raw: DataFrame, warehouse: Warehouse, clients: DataFrame
) -> DataStreamWriter:
    """Maintain running counts of critical defects per statement date."""
    is_mismatch = F.col("currency_mismatch")
    is_negative = F.col("negative_quantity")
    is_orphan = F.col("orphan_client")
    conditions = {
        "holdings": F.lit(True),
        "currency_mismatches": is_mismatch,
        "negative_quantities": is_negative,
        "orphans": is_orphan,
        "failing_holdings": is_mismatch | is_negative | is_orphan,
    }

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("as_of_date").agg(
            *[F.sum(name).alias(name) for name in conditions]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = with_orphan_flag(batch_df, clients)
        counts = flagged_df.select(
            "as_of_date",
            *[
                condition.cast("long").alias(name)
                for name, condition in conditions.items()
            ],
        )
        warehouse.replace(
            FLAG_COUNTS_TABLE,
            update_running_aggregate(
                warehouse, RUNNING_FLAG_COUNTS_TABLE, batch_id, counts, sum_counts
            ),
        )

    staged_holdings = stg_holdings(raw).select(
        "client_id", "as_of_date", "currency_mismatch", "negative_quantity"
    )
    return create_foreach_batch_writer(
        staged_holdings, warehouse, FLAG_COUNTS_TABLE, process_batch
    )


def track_repeated_ids(raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track duplicate holding IDs in ``DUPLICATE_IDS_TABLE``, distinguishing exact duplicates from conflicts.

    The state store holds one entry per ID and one per record version, so each micro-batch updates only its own IDs
    and there is no limit on the number of versions per ID.
    """
    holdings = typed_holdings(raw).filter(F.col("holding_id").isNotNull())
    # Identify each version by a 128-bit hash. xxhash64 normalizes -0.0 and NaN but skips nulls, so add null flags.
    hash_inputs = [
        expr for column in holdings.columns for expr in (F.isnull(column), column)
    ]
    hashed_df = holdings.select(
        "holding_id",
        *[
            F.xxhash64(F.lit(name), *hash_inputs).alias(name)
            for name in _VERSION_COLUMNS
        ],
    )
    distinct_versions = (
        _deduplicate_within_batches(hashed_df)
        .dropDuplicates(_VERSION_COLUMNS)
        .select("holding_id", F.lit(True).alias("is_new"))
    )
    duplicate_ids = (
        hashed_df.select("holding_id", F.lit(False).alias("is_new"))
        .unionByName(distinct_versions)
        .groupBy("holding_id")
        .agg(
            F.count_if(~F.col("is_new")).alias("arrivals"),
            F.count_if("is_new").alias("versions"),
        )
        .filter(F.col("arrivals") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )
    return create_upsert_writer(
        duplicate_ids, warehouse, DUPLICATE_IDS_TABLE, "holding_id"
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch without keeping state, so heavily duplicated rows do not cause shuffle skew."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
