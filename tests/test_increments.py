"""Incremental loads must match a full rebuild, regardless of how they are batched, retried or interrupted."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyward import crosscheck
from tallyward.plans import increments, models
from tallyward.plans.queries import warehouse_incremental_load
from tallyward.quality.changes import record_failure_changes, record_failures
from tallyward.quality.checks import standard_checks
from tallyward.quality.queries import dq_failure_changes
from tallyward.sources.deliveries import DELIVERED_TABLES
from tallyward.sources.inputs import RAW_COLUMNS, read_input
from tallyward.sources.warehouse import Warehouse, plain_name
from tests import brute_force
from tests.comparison import assert_rows, assert_same_rows, connect, fetch, to_tuples
from tests.sample_data import START, to_csv_text, make_dirty_tables, write_tables
from tests.support import settings, stages_run

STATEMENTS = crosscheck.load_statements()


@pytest.fixture(scope="module")
def merged_data(tmp_path_factory) -> str:
    """Write the dirty tables with the valid records of each distinct delivery appended."""
    tables = make_dirty_tables()
    for table in DELIVERED_TABLES:
        for text in {
            text for _, name, _, text in tables["csv_files"] if name == f"{table}.csv"
        }:
            tables[f"raw_{table}"] += [
                record[1:]
                for record in brute_force.get_valid_records(text, RAW_COLUMNS[table])
            ]
    return write_tables(tmp_path_factory.mktemp("merged"), tables)


def test_interrupted_and_repeated_loads_match_full_rebuild(
    spark, odd_data, merged_data, monkeypatch
):
    def fail_after_fact_append(warehouse: Warehouse, name: str, rows):
        original_append(warehouse, name, rows)
        if name == models.FCT_HOLDING:
            raise InterruptedError

    warehouse = models.build(
        increments.writable_copy(Warehouse.scratch(spark, odd_data)),
        partition_fact=True,
    )
    files = read_input(spark, odd_data, "csv_files")
    original_append = Warehouse.append
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Warehouse, "append", fail_after_fact_append)
        increments.apply_deliveries(warehouse, files.filter("file_id % 3 > 0"))
    for _ in range(2):
        increments.apply_deliveries(warehouse, files)

    rebuild_conn = connect(merged_data)
    for name in [*(f"raw.{table}" for table in DELIVERED_TABLES), *models.MODEL_NAMES]:
        statement = STATEMENTS.get(plain_name(name), f"FROM {plain_name(name)}")
        assert_same_rows(warehouse.read(name).toArrow(), fetch(rebuild_conn, statement))
    reasons = warehouse.read(increments.REJECTS).select("reason").distinct()
    assert_rows(reasons, [("unreadable_file",), ("wrong_field_count",)])


def test_fact_rows_are_classified_as_inserted_adopted_or_unchanged(spark, tmp_path):
    def make_holding(holding_id: str | None, client_id: str | None) -> tuple:
        return (holding_id, client_id, "OAK", "1", "1", "USD", "2026-01-05")

    holdings_csv = to_csv_text(
        RAW_COLUMNS["holdings"],
        [make_holding("H2", "C2"), make_holding("H9", "C9"), make_holding(None, "C1")],
    )
    deliveries = [
        ("holdings.csv", holdings_csv),
        ("holdings.csv", holdings_csv),
        ("clients.csv", 'client_id\nC2\n""\n'),
    ]
    tables = {
        "raw_clients": [("C1", *[None] * 7)],
        "raw_holdings": [
            make_holding("H1", "C1"),
            make_holding("H2", "C2"),
            make_holding("H3", "C2"),
            make_holding(None, None),
        ],
        "csv_files": [
            (key, name, START.replace(month=8 + key), text)
            for key, (name, text) in enumerate(deliveries)
        ],
    }
    fact = warehouse_incremental_load(spark, write_tables(tmp_path, tables))
    expected = [
        *[
            ("H1", False, "unchanged"),
            (None, True, "unchanged"),
            ("H2", False, "adopted"),
            ("H3", False, "adopted"),
        ],
        *[
            ("H2", False, "inserted"),
            ("H9", True, "inserted"),
            (None, False, "inserted"),
        ],
    ]
    assert_rows(fact.select("holding_id", "orphan_client", "change_kind"), expected)


def test_failure_changes_match_sql_checks_before_and_after_load(
    spark, odd_data, merged_data
):
    before, after = (
        Counter(to_tuples(fetch(connect(data_dir), STATEMENTS["standard_failures"])))
        for data_dir in (odd_data, merged_data)
    )
    expected = [
        (
            *key,
            before[key],
            after[key],
            "new" if not before[key] else "persisting" if after[key] else "resolved",
        )
        for key in before | after
    ]
    assert {row[-1] for row in expected} == {"new", "resolved", "persisting"}
    assert_rows(dq_failure_changes(spark, odd_data), expected)


def test_load_without_deliveries_is_noop(spark, empty_data):
    assert warehouse_incremental_load(spark, empty_data).isEmpty()
    changes = dq_failure_changes(spark, empty_data)
    assert_rows(
        changes.select("failing_key", "change_kind"), [("row_count", "persisting")]
    )


@pytest.fixture(scope="module")
def small_delivery(tmp_path_factory) -> str:
    """Write 3,000 clients, holdings and prices, plus deliveries of one new holding and the only orphan's client."""
    holdings = [
        (f"H{key}", f"C{key % 300}", f"T{key}", "1", "1", "USD", "2026-01-05")
        for key in range(3_001)
    ]
    deliveries = [
        ("holdings.csv", to_csv_text(RAW_COLUMNS["holdings"], holdings[-1:])),
        ("clients.csv", "client_id\nLATE\n"),
    ]
    tables = {
        "raw_clients": [(f"C{key}", *[None] * 7) for key in range(3_000)],
        "raw_holdings": [("H0", "LATE", *holdings[0][2:]), *holdings[1:-1]],
        "raw_prices": [
            ("2026-01-05", f"T{key}", "2", "USD") for key in range(1, 3_001)
        ],
        "raw_fx_usdcad": [("2026-01-05", "1.5")],
        "csv_files": [
            (key, name, START, text) for key, (name, text) in enumerate(deliveries)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("small_delivery"), tables)


def test_delivery_too_large_to_broadcast_does_not_shuffle_stored_tables(
    spark, small_delivery
):
    warehouse = models.build(
        increments.writable_copy(Warehouse.scratch(spark, small_delivery))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        fact = increments.trace_loads(
            warehouse, [read_input(spark, small_delivery, "csv_files")]
        ).collect()
    change_counts = Counter((row.change_kind, row.market_value_cad) for row in fact)
    assert change_counts == {
        ("unchanged", 3.0): 2_999,
        ("adopted", None): 1,
        ("inserted", 3.0): 1,
    }
    # Only the client IDs are fully shuffled: once to look up the new holding's client, and once to resolve orphans.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * 3_000 + 500


def test_late_arriving_client_resolves_failure_without_shuffling_fact_table(
    spark, small_delivery
):
    warehouse = models.build(
        increments.writable_copy(Warehouse.scratch(spark, small_delivery))
    )
    checks = standard_checks("holding_client_fk")
    record_failures(warehouse, checks, START.date())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), stages_run(
        spark
    ) as stages:
        increments.apply_deliveries(
            warehouse, read_input(spark, small_delivery, "csv_files")
        )
        changes = record_failure_changes(warehouse, checks, START.date())
    assert_rows(changes, [("holding_client_fk", "critical", "H0", 1, 0, "resolved")])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3_000 + 500


def test_build_and_checks_scale_task_count_with_table_size(spark, small_delivery):
    warehouse = Warehouse.scratch(spark, small_delivery)
    checks = standard_checks("holding_id_unique")
    small_task_conf = {
        "spark.tallyward.taskBytes": "4096",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.autoBroadcastJoinThreshold": "1k",
    }
    with settings(spark, small_task_conf), stages_run(spark) as stages:
        record_failures(models.build(warehouse), checks, START.date())
        assert record_failure_changes(warehouse, checks, START.date()).isEmpty()
    assert warehouse.read(models.FCT_HOLDING).count() == 3_000
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages) < 1_500
    )
