"""Tests that streaming jobs match their batch results regardless of input order, batching, restarts and replays."""

from __future__ import annotations

import random
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyward import crosscheck
from tallyward.plans.models import LazyModels
from tallyward.session import create_local_dataframe
from tallyward.sources.inputs import RAW_COLUMNS, stream_folder
from tallyward.sources.warehouse import BATCH_ID, Warehouse, plain_name
from tallyward.streaming import clients, holdings, queries, rates
from tallyward.streaming.jobs import STREAM_JOBS
from tallyward.streaming.sink import run_available_now
from tests import brute_force
from tests.comparison import assert_rows, assert_same_rows, connect, fetch
from tests.sample_data import make_dirty_tables, write_rows

TABLES = make_dirty_tables()


class FailingWarehouse(Warehouse):
    """Warehouse that raises right after writing ``fail_after_table``, before the stream commits its micro-batch."""

    def __init__(self, warehouse: Warehouse, fail_after_table: str) -> None:
        super().__init__(warehouse.spark, warehouse.root)
        self.fatal = fail_after_table

    def replace(self, name: str, *args) -> DataFrame:
        return self._unless_fatal(name, super().replace(name, *args))

    def put_batch(self, name: str, *args) -> DataFrame:
        return self._unless_fatal(name, super().put_batch(name, *args))

    def _unless_fatal(self, name: str, written_df: DataFrame) -> DataFrame:
        if name == self.fatal:
            raise InterruptedError("the machine was lost")
        return written_df


@pytest.fixture
def run_with_mishaps(
    spark, warehouse, odd_data, tmp_path
) -> Callable[[str, str], None]:
    """Return a runner that streams randomly ordered input in three batches, failing and restarting in the second."""

    def run_job(job_name: str, fail_after_table: str) -> None:
        job = STREAM_JOBS[job_name]
        input_dir = tmp_path / "arrivals"
        for lookup in job.lookups:
            warehouse.replace(lookup, LazyModels(spark, odd_data).read(lookup))
        rows = random.Random(5).sample(TABLES[job.source], len(TABLES[job.source]))
        for batch in range(3):
            write_rows(input_dir / f"{batch}.parquet", job.source, rows[batch::3])
            if batch == 1:
                with pytest.raises(
                    StreamingQueryException, match="the machine was lost"
                ):
                    run_available_now(
                        job.writer(
                            FailingWarehouse(warehouse, fail_after_table),
                            str(input_dir),
                        )
                    )
            run_available_now(
                job.writer(Warehouse(spark, warehouse.root), str(input_dir))
            )

    return run_job


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        ("valuation", holdings.STREAMED_FACT_TABLE, "stream_holding_valuation"),
        ("flag-counts", holdings.FLAG_COUNTS_TABLE, "stream_holding_flag_counts"),
        ("repeated-ids", holdings.DUPLICATE_IDS_TABLE, "stream_duplicate_holding_ids"),
        ("clients", clients.STREAMED_CLIENTS_TABLE, "stream_client_survivors"),
        ("rates", rates.LATEST_RATES_TABLE, "stream_fx_latest_rates"),
        ("outages", rates.OUTAGES_TABLE, "stream_feed_outages"),
    ],
)
def test_stream_matches_batch_result(
    run_with_mishaps, warehouse, odd_data, job, table, statement
):
    run_with_mishaps(job, table)
    actual_df = warehouse.sql_session().table(plain_name(table)).drop(BATCH_ID)
    expected = fetch(connect(odd_data), crosscheck.load_statements()[statement])
    assert expected.num_rows > 0
    assert_same_rows(actual_df.toArrow(), expected)


def test_duplicate_file_is_ingested_once(spark, run_with_mishaps, warehouse, odd_data):
    texts = {text for _, name, _, text in TABLES["csv_files"] if name == "holdings.csv"}
    expected = [
        record
        for text in texts
        for record in brute_force.get_valid_records(text, RAW_COLUMNS["holdings"])
    ]
    run_with_mishaps("landing", holdings.DELIVERED_HOLDINGS_TABLE)
    assert_rows(
        warehouse.read(holdings.DELIVERED_HOLDINGS_TABLE).drop("file_id", BATCH_ID),
        expected,
    )
    assert_rows(queries.stream_csv_landing(spark, odd_data), expected)
    reject_reasons_df = (
        warehouse.read(holdings.REJECTS_TABLE).select("reason").distinct()
    )
    assert_rows(reject_reasons_df, [("unreadable_file",), ("wrong_field_count",)])


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, warehouse):
    expected = {}
    batches = [{"a": 0, None: 0, "old": 0}, {"a": 1}, {None: 2, "b": 2}, {}, {"b": 4}]
    for batch_id in (0, 1, 2, 2, 3, 4):
        batch_df = create_local_dataframe(
            spark, list(batches[batch_id].items()), "key string, value int"
        )
        warehouse.upsert_batch(
            "core.keyed", batch_id, batch_df, "key", batches_per_snapshot=2
        )
        expected.update(batches[batch_id])
        assert_rows(warehouse.read("core.keyed"), expected.items())


def test_state_updates_per_batch_do_not_grow_over_time(spark, warehouse, tmp_path):
    for batch in range(5):
        rows = [
            (key, "C1", "T", "1", ["0", "-0.0"][batch % 2], "CAD", None)
            for key in ("again", f"new {batch}")
        ]
        write_rows(tmp_path / "arrivals" / f"{batch}.parquet", "raw_holdings", rows)
    stream_df = stream_folder(
        spark, str(tmp_path / "arrivals"), "raw_holdings", bytes_per_batch=1
    )
    query = (
        holdings.track_repeated_ids(stream_df, warehouse)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    update_counts = [
        sum(state.numRowsUpdated for state in batch.stateOperators)
        for batch in query.recentProgress
    ]
    assert len(update_counts) == 5 and update_counts[4] == update_counts[1]
    assert warehouse.names() == [holdings.DUPLICATE_IDS_TABLE]
    assert_rows(warehouse.read(holdings.DUPLICATE_IDS_TABLE), [("again", 5, 1, False)])


@pytest.mark.parametrize(("job", "stores"), [("repeated-ids", 2), ("clients", 1)])
def test_keyed_streams_use_rocksdb_state_store_by_default(
    spark, warehouse, tmp_path, job, stores
):
    default_session = spark.newSession()
    source = STREAM_JOBS[job].source
    for config_key in default_session.conf.getAll:
        if config_key.startswith("spark.sql.streaming.stateStore"):
            default_session.conf.unset(config_key)
    write_rows(tmp_path / "arrivals" / "0.parquet", source, TABLES[source])
    writer = STREAM_JOBS[job].writer(
        Warehouse(default_session, warehouse.root), str(tmp_path / "arrivals")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert [
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    ] == [True] * stores


def test_holding_versions_distinguish_null_position_but_ignore_formatting(
    spark, warehouse, tmp_path
):
    swapped_null_rows = [
        ("moved", "X", None, "1", "1", "CAD", None),
        ("moved", None, "X", "1", "1", "CAD", None),
    ]
    hot_key_rows = [
        ("flood", "C1", "T", "1", amount, "CAD", None)
        for amount in ["NaN", " nan"] * 15_000
    ]
    write_rows(
        tmp_path / "arrivals" / "0.parquet",
        "raw_holdings",
        swapped_null_rows + hot_key_rows,
    )
    run_available_now(
        STREAM_JOBS["repeated-ids"].writer(warehouse, str(tmp_path / "arrivals"))
    )
    assert_rows(
        warehouse.read(holdings.DUPLICATE_IDS_TABLE),
        [("moved", 2, 2, True), ("flood", 30_000, 1, False)],
    )
