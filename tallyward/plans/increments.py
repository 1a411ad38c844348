"""Incremental loads of branch deliveries into an existing warehouse, with the same result as a full rebuild.

Before a load is applied, its files are staged along with a baseline row count for each table. After a failure, the
counts show which tables were already written, and the next run completes the failed load before starting its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.reshape import union_all
from tallyward.operators.sieve import BloomFilter, sparse_join
from tallyward.operators.sizes import fits_broadcast
from tallyward.plans import core, staging
from tallyward.plans.models import (
    DIM_ADVISOR,
    DIM_CLIENT,
    FCT_HOLDING,
    STG_CLIENTS,
    STG_FX,
    STG_HOLDINGS,
    STG_PRICES,
)
from tallyward.session import run_in_parallel
from tallyward.sources.deliveries import (
    DELIVERED_TABLES,
    accepted_records,
    content_digest,
    filter_files_by_table,
    rejected_records,
)
from tallyward.sources.inputs import RAW_COLUMNS
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

APPLIED_FILES = "raw.applied_files"
REJECTS = "raw.delivery_rejects"
LOAD_FILES = "raw.last_load_files"
LOAD_BASELINE = "raw.last_load_baseline"

_FILE_IDENTITY = ["file_name", "digest"]
_INCREMENTAL_TABLES = (
    *(f"raw.{table}" for table in DELIVERED_TABLES),
    *(STG_CLIENTS, STG_HOLDINGS, DIM_ADVISOR, FCT_HOLDING, REJECTS, APPLIED_FILES),
)


def apply_deliveries(warehouse: Warehouse, files: DataFrame) -> None:
    """Update the raw tables and all models with the delivered ``files`` that have not been applied yet.

    Files are deduplicated by name and content. Malformed records and unreadable files go to ``REJECTS``.
    """
    if (
        warehouse.exists(LOAD_FILES)
        and not _new_files(warehouse, warehouse.read(LOAD_FILES)).isEmpty()
    ):
        _StagedLoad(warehouse).apply()
    new_file_ids = materialize(_new_files(warehouse, files))
    if not new_file_ids.isEmpty():
        existing_tables = filter(warehouse.exists, _INCREMENTAL_TABLES)
        row_counts = union_all(
            warehouse.read(name).groupBy().count().withColumn("name", F.lit(name))
            for name in existing_tables
        )
        warehouse.replace(LOAD_BASELINE, row_counts)
        warehouse.replace(LOAD_FILES, files.join(new_file_ids, "file_id", "left_semi"))
        _StagedLoad(warehouse).apply()


def writable_copy(source: Warehouse) -> Warehouse:
    """Copy the raw tables of ``source`` to a scratch warehouse, for testing deliveries against read-only inputs."""
    target = Warehouse.scratch(source.spark)
    run_in_parallel(
        source.spark,
        lambda table: target.replace(f"raw.{table}", source.read(f"raw.{table}")),
        RAW_COLUMNS,
    )
    return target


def trace_loads(warehouse: Warehouse, loads: Sequence[DataFrame]) -> DataFrame:
    """Apply ``loads`` in order and return the stored fact table with each row's ``change_kind`` across all loads.

    A row is ``inserted``, ``adopted`` (an orphan resolved by a late-arriving client) or ``unchanged``. Full-row
    comparison is limited to the holding ids present in ``loads``.
    """
    incoming_ids = materialize(
        _parse_table_records(union_all(loads), "holdings")
        .transform(staging.typed_holdings)
        .select("holding_id")
    )
    initial_fact = warehouse.read(FCT_HOLDING)
    matched_rows = materialize(
        _null_safe_filter_join(initial_fact, incoming_ids, "holding_id")
    )
    orphan_client_ids = materialize(
        initial_fact.filter("orphan_client").select("client_id").distinct()
    )
    for files in loads:
        apply_deliveries(warehouse, files)

    fact = warehouse.read(FCT_HOLDING)
    resolved_client_ids = materialize(
        orphan_client_ids.join(warehouse.read(DIM_CLIENT), "client_id", "left_semi")
    )
    unmatched_rows = _null_safe_filter_join(
        fact, incoming_ids, "holding_id", "left_anti"
    )
    old_rows = _clear_orphan_flags(matched_rows, resolved_client_ids).select(
        *fact.columns
    )
    inserted_rows = _null_safe_filter_join(fact, incoming_ids, "holding_id").exceptAll(
        old_rows
    )
    change_kind = F.nvl2("adopted", F.lit("adopted"), F.lit("unchanged")).alias(
        "change_kind"
    )
    existing_rows = _clear_orphan_flags(
        unmatched_rows.unionByName(matched_rows), resolved_client_ids
    ).select(*fact.columns, change_kind)
    return existing_rows.unionByName(
        inserted_rows.withColumn("change_kind", F.lit("inserted"))
    )


class _StagedLoad:
    """The load currently staged in a warehouse. Every step is idempotent."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.files = warehouse.read(LOAD_FILES)
        self.baseline = dict(
            warehouse.read(LOAD_BASELINE).select("name", "count").collect()
        )

    def apply(self) -> None:
        spark = self.warehouse.spark
        parsed_tables = run_in_parallel(
            spark,
            lambda table: materialize(_parse_table_records(self.files, table)),
            DELIVERED_TABLES,
        )
        raw = {f"raw.{table}": df for table, df in zip(DELIVERED_TABLES, parsed_tables)}
        holdings = staging.stg_holdings(raw["raw.holdings"])
        clients = staging.clean_clients(raw["raw.clients"])
        new_rows_by_table = {
            **raw,
            REJECTS: rejected_records(self.files),
            STG_HOLDINGS: holdings,
            DIM_ADVISOR: core.dim_advisor(raw["raw.advisors"]),
        }
        run_in_parallel(
            spark,
            lambda table: self._append(table, new_rows_by_table[table]),
            new_rows_by_table,
        )
        with self.warehouse.tasks_sized_for([STG_CLIENTS, LOAD_FILES]):
            if not clients.isEmpty():
                client_ids = materialize(clients.select("client_id").distinct())
                self._rank_again(clients, client_ids)
                self._adopt_orphans(client_ids)
            self._append(FCT_HOLDING, self._valued(holdings))
        self._append(APPLIED_FILES, _file_identities(self.files))

    def _is_behind(self, table: str) -> bool:
        return not self.warehouse.exists(table) or self.warehouse.read(
            table
        ).count() == self.baseline.get(table, 0)

    def _append(self, table: str, df: DataFrame) -> None:
        if self._is_behind(table):
            self.warehouse.append(table, df)

    def _valued(self, holdings: DataFrame) -> DataFrame:
        """Build fact rows for the delivered holdings. Most prices are not needed, so avoid shuffling them."""
        rates, prices, clients = map(
            self.warehouse.read, (STG_FX, STG_PRICES, DIM_CLIENT)
        )
        if not fits_broadcast(prices):
            price_keys = holdings.select(
                "ticker", F.col("as_of_date").alias("price_date")
            )
            prices = materialize(
                BloomFilter(price_keys, price_keys.columns).passed(prices)
            )
        return core.fct_holding(holdings, rates, prices, clients)

    def _rank_again(self, clients: DataFrame, client_ids: DataFrame) -> None:
        """Re-rank the delivered client ids and rebuild the dimension. Other records are copied without sorting."""
        staged = self.warehouse.read(STG_CLIENTS)
        if self._is_behind(STG_CLIENTS):
            affected = (
                _null_safe_filter_join(staged, client_ids, "client_id")
                .drop("dedupe_rank")
                .unionByName(clients)
            )
            unaffected = _null_safe_filter_join(
                staged, client_ids, "client_id", "left_anti"
            )
            staged = self.warehouse.replace(
                STG_CLIENTS, unaffected.unionByName(staging.rank_clients(affected))
            )
        self.warehouse.replace(DIM_CLIENT, core.dim_client(staged))

    def _adopt_orphans(self, client_ids: DataFrame) -> None:
        """Clear orphan flags for late-arriving clients. For a partitioned fact table, rewrite only affected dates."""
        fact = self.warehouse.read(FCT_HOLDING)
        partition_col = self.warehouse.partition_column(FCT_HOLDING)
        orphans = sparse_join(
            fact.filter("orphan_client"), client_ids, ["client_id"], "left_semi"
        )
        resolved_keys = materialize(
            orphans.select("client_id", "as_of_date").distinct()
        )
        if resolved_keys.isEmpty():
            return
        resolved_client_ids = materialize(resolved_keys.select("client_id").distinct())
        if partition_col is None:
            self.warehouse.replace(
                FCT_HOLDING,
                _clear_orphan_flags(fact, resolved_client_ids).select(*fact.columns),
            )
        else:
            affected_dates = materialize(resolved_keys.select(partition_col).distinct())
            updated = _clear_orphan_flags(
                _null_safe_filter_join(fact, affected_dates, partition_col),
                resolved_client_ids,
            ).select(*fact.columns)
            self.warehouse.replace_partitions(FCT_HOLDING, materialize(updated))


def _new_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the lowest ``file_id`` of each distinct delivery that has not been applied yet."""
    deliveries = _file_identities(filter_files_by_table(files, *DELIVERED_TABLES))
    unique_files = deliveries.groupBy(*_FILE_IDENTITY).agg(
        F.min("file_id").alias("file_id")
    )
    if warehouse.exists(APPLIED_FILES):
        unique_files = unique_files.join(
            warehouse.read(APPLIED_FILES), _FILE_IDENTITY, "left_anti"
        )
    return unique_files.select("file_id")


def _file_identities(files: DataFrame) -> DataFrame:
    return files.select(
        "file_id", "file_name", F.coalesce(content_digest(), F.lit("")).alias("digest")
    )


def _parse_table_records(files: DataFrame, table: str) -> DataFrame:
    return accepted_records(
        filter_files_by_table(files, table), RAW_COLUMNS[table]
    ).select(*RAW_COLUMNS[table])


def _clear_orphan_flags(fact: DataFrame, client_ids: DataFrame) -> DataFrame:
    """Clear the orphan flag on the given clients' holdings and mark them as ``adopted``."""
    flagged = sparse_join(
        fact, client_ids.withColumn("adopted", F.lit(True)), ["client_id"]
    )
    return flagged.withColumn(
        "orphan_client", F.col("orphan_client") & F.col("adopted").isNull()
    )


def _null_safe_filter_join(
    df: DataFrame, keys_df: DataFrame, join_key: str, how: str = "left_semi"
) -> DataFrame:
    """Perform a null-safe semi or anti join. The join key is wrapped in a struct so that nulls compare equal."""
    distinct_keys = keys_df.select(F.struct(join_key).alias("_key")).distinct()
    return sparse_join(
        df.withColumn("_key", F.struct(join_key)), distinct_keys, ["_key"], how
    ).drop("_key")
