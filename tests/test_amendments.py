"""Tests for warehouse table upserts and fact table restatements."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyward.plans import core, models, queries, staging, upserts
from tallyward.plans.restatement import restate_fact, restate_from_feed
from tallyward.sources.inputs import RAW_COLUMNS, get_raw_table_paths
from tallyward.sources.warehouse import Warehouse
from tests import brute_force
from tests.comparison import assert_rows, collect_rows
from tests.sample_data import (
    START,
    answer,
    make_clean_tables,
    make_dirty_tables,
    write_tables,
)
from tests.support import make_input_table


def list_parquet_files(warehouse: Warehouse, name: str) -> set[Path]:
    return set(Path(warehouse.path(name)).rglob("*.parquet"))


def test_upsert_matches_full_rebuild_and_is_idempotent(
    spark, warehouse, odd_data, either_route
):
    def build_dim_client(raw_rows: list[tuple]):
        return core.dim_client(
            staging.stg_clients(make_input_table(spark, "raw_clients", raw_rows))
        )

    tables = make_dirty_tables()
    csv_texts = [
        text for _, name, _, text in tables["csv_files"] if name == "clients.csv"
    ]
    incoming_rows = [
        record[1:]
        for text in csv_texts
        for record in brute_force.get_valid_records(text, RAW_COLUMNS["clients"])
    ]
    existing_by_id = {
        row[0]: row
        for row in collect_rows(
            warehouse.replace(
                models.DIM_CLIENT, build_dim_client(tables["raw_clients"])
            )
        )
    }
    rebuilt_rows = collect_rows(build_dim_client(tables["raw_clients"] + incoming_rows))
    expected = [
        (
            *row,
            (
                "inserted"
                if row[0] not in existing_by_id
                else "unchanged" if row == existing_by_id[row[0]] else "updated"
            ),
        )
        for row in rebuilt_rows
    ]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_rows(queries.dim_client_upsert(spark, odd_data), expected)

    csv_files_df = make_input_table(spark, "csv_files", tables["csv_files"])
    assert_rows(upserts.upsert_clients(warehouse, csv_files_df), expected)
    assert_rows(warehouse.read(models.DIM_CLIENT), rebuilt_rows)
    written_files = list_parquet_files(warehouse, models.DIM_CLIENT)
    assert_rows(
        upserts.upsert_clients(warehouse, csv_files_df),
        [(*row, "unchanged") for row in rebuilt_rows],
    )
    assert list_parquet_files(warehouse, models.DIM_CLIENT) == written_files


def test_upsert_after_failed_overwrite_loses_no_data(spark, warehouse):
    snapshot_df = make_input_table(spark, "raw_fx_usdcad", [("2026-01-02", "1.2")])
    warehouse.replace(upserts.FX_RATES, staging.typed_rates(snapshot_df))
    upserts.upsert_rates(
        warehouse,
        make_input_table(
            spark, "fx_payloads", [(1, START, 200, answer(("2026-01-05", 1.5)))]
        ),
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace(
            upserts.FX_RATES,
            spark.range(1).select(F.raise_error("lost").cast("int").alias("rate")),
        )

    upserts.upsert_rates(
        warehouse,
        make_input_table(
            spark, "fx_payloads", [(2, START, 200, answer(("2026-01-06", 1.6)))]
        ),
    )
    assert_rows(
        warehouse.read(upserts.FX_RATES).select("usd_cad"), [(1.2,), (1.5,), (1.6,)]
    )


def test_restatement_overwrites_only_affected_date_partitions(spark, tmp_path):
    raw_paths = get_raw_table_paths(
        write_tables(tmp_path / "raw", make_clean_tables(12))
    )
    warehouse = models.build(
        Warehouse(spark, str(tmp_path / "warehouse"), external=raw_paths),
        partition_fact=True,
    )
    files_before = list_parquet_files(warehouse, models.FCT_HOLDING)
    revision_df = make_input_table(
        spark, "fx_payloads", [(1, START, 200, answer(("2026-01-02", 1.5)))]
    )

    (summary,) = restate_from_feed(warehouse, revision_df).collect()
    assert (
        summary.rows_before == summary.rows_after
        and summary.value_before_cad < summary.value_after_cad
    )
    files_after = list_parquet_files(warehouse, models.FCT_HOLDING)
    assert {file.parent.name for file in files_before ^ files_after} == {
        "as_of_date=2026-01-02"
    }
    assert_rows(
        warehouse.read(models.STG_FX),
        staging.daily_rates(warehouse.read(upserts.FX_RATES)),
    )
    assert_rows(warehouse.read(models.FCT_HOLDING), models.FACT.plan(warehouse))

    assert restate_from_feed(warehouse, revision_df).isEmpty()
    assert list_parquet_files(warehouse, models.FCT_HOLDING) == files_after


def test_restatement_rejects_fact_table_not_partitioned_by_date(spark, warehouse):
    warehouse.replace(models.FCT_HOLDING, spark.range(1))
    with pytest.raises(ValueError, match="partition_fact"):
        restate_fact(warehouse, spark.range(1))
