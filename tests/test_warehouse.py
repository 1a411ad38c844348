from __future__ import annotations

from graphlib import CycleError

import pytest
from pyspark.sql import functions as F

from tallyward.plans import queries
from tallyward.plans.sql_models import run_sql_models
from tallyward.session import JOB_ERRORS
from tallyward.sources.scratch import (
    CHECKPOINT_SETTING,
    CODEC_SETTING,
    materialize,
    get_shared_dir,
)
from tallyward.sources.sql import plan_read_only_query
from tallyward.sources.warehouse import Warehouse
from tests.comparison import assert_rows, collect_rows
from tests.support import settings


def write_models(base_dir, models: dict[str, str]) -> str:
    for name, sql in models.items():
        model_path = base_dir / "models" / f"{name.replace('.', '/')}.sql"
        model_path.parent.mkdir(parents=True, exist_ok=True)
        model_path.write_text(sql)
    return str(base_dir / "models")


def test_replace_and_append_persist_across_warehouse_instances(spark, warehouse):
    for _ in range(2):
        warehouse.replace("core.replaced", spark.range(2))
        warehouse.append("dq.appended", spark.range(2))
    reopened = Warehouse(spark, warehouse.root)
    assert {name: reopened.read(name).count() for name in reopened.names()} == {
        "core.replaced": 2,
        "dq.appended": 4,
    }


def test_failed_or_unpublished_write_preserves_existing_rows(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.replace("core.kept", spark.range(row_count))
        with pytest.raises(JOB_ERRORS):
            warehouse.replace(
                "core.kept",
                spark.range(1).select(F.raise_error("lost").cast("int").alias("other")),
            )
        warehouse.stage("core.kept", spark.range(9))
        assert Warehouse(spark, warehouse.root).read("core.kept").count() == row_count


def test_replace_accepts_dataframe_derived_from_target_table(spark, warehouse):
    df = warehouse.replace("core.grown", spark.range(1))
    for _ in range(3):
        df = warehouse.replace("core.grown", df.union(df))
    assert df.count() == 8


@pytest.mark.parametrize(
    ("first", "second"), [("core.lots", "marts.Lots"), ("raw.lots", "core.raw_lots")]
)
def test_rejects_unqualified_table_name_collision(spark, warehouse, first, second):
    warehouse.replace(first, spark.range(1))
    with pytest.raises(ValueError, match="both go by the name"):
        warehouse.replace(second, spark.range(1))


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("SELECT max(id) FROM core.lots", 1),
        ("SELECT max(lots.id) + max(RAW.lots.id) FROM `raw` . Lots", 8),
        (
            "SELECT max(raw.id) FROM raw.lots raw JOIN core.lots AS core ON raw.id = core.id",
            1,
        ),
        ("WITH lots AS (SELECT 9 AS id) SELECT max(id) FROM (TABLE core.lots)", 1),
        ("SELECT 'core.lots' -- isn't core.lots\n FROM core.lots LIMIT 1", "core.lots"),
    ],
)
def test_sql_resolves_layer_qualified_names_in_own_warehouse(
    spark, warehouse, tmp_path, sql, expected
):
    warehouse.replace("core.lots", spark.range(2))
    warehouse.replace("raw.lots", spark.range(5))
    Warehouse(spark, str(tmp_path / "other"), catalog=True).replace(
        "core.lots", spark.range(50)
    )
    assert_rows(plan_read_only_query(warehouse.sql_session(), sql), [(expected,)])


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.append("dq.log", spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        warehouse.append("dq.log", spark.range(1).toDF("other"))


@pytest.mark.parametrize(
    "name", ["plain", "attic.table", "core.../../elsewhere", "core._hidden", "core."]
)
def test_rejects_invalid_table_names_and_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.replace(name, spark.range(1))


def test_input_tables_are_read_only(spark, odd_data):
    with pytest.raises(ValueError, match="read-only"):
        Warehouse.scratch(spark, odd_data).replace("raw.clients", spark.range(1))


def test_intermediate_results_are_written_to_shared_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_shared_dir(spark) == checkpoint_dir.rstrip("/")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_sql_models_are_built_in_dependency_order(spark, warehouse, tmp_path):
    warehouse.replace("raw.numbers", spark.range(3))
    models = {
        "staging.doubled": "SELECT id * 2 AS n FROM raw_numbers",
        "marts.z_total": "-- Feeds a_report.\nSELECT sum(n) AS n FROM doubled",
        "marts.a_report": "CREATE OR REPLACE TABLE marts.a_report AS SELECT n + 1 AS n FROM z_total;",
    }
    for _ in range(2):
        assert run_sql_models(warehouse, write_models(tmp_path, models)) == list(models)
        assert_rows(warehouse.read("marts.a_report"), [(7,)])


@pytest.mark.parametrize(
    ("models", "error"),
    [
        ({"core.kept": "SELECT * FROM kept"}, ValueError),
        (
            {"core.kept": "SELECT 5 AS id WHERE 5 > (SELECT max(id) FROM kept)"},
            ValueError,
        ),
        (
            {"core.kept": "SELECT 5 AS id WHERE 5 > (SELECT max(id) FROM Core.kept)"},
            ValueError,
        ),
        ({"core.kept": "SELECT 1 DIV id AS id FROM range(3)"}, JOB_ERRORS),
        (
            {"staging.first": "SELECT 1 AS id", "marts.KEPT": "SELECT 1 AS id"},
            ValueError,
        ),
        ({"marts.dim_client": "SELECT 1 AS id"}, ValueError),
        ({"core.other": "CREATE TABLE core.kept AS SELECT 1 AS id"}, ValueError),
        (
            {"core.kept": "SELECT * FROM other", "core.other": "SELECT * FROM kept"},
            CycleError,
        ),
        ({}, FileNotFoundError),
    ],
)
def test_invalid_sql_models_leave_warehouse_unchanged(
    spark, warehouse, tmp_path, models, error
):
    warehouse.replace("core.kept", spark.range(2))
    with pytest.raises(error):
        run_sql_models(warehouse, write_models(tmp_path, models))
    assert warehouse.names() == ["core.kept"]
    assert_rows(warehouse.read("core.kept"), [(0,), (1,)])


def test_example_models_build(spark, odd_data):
    row_counts = dict(
        collect_rows(
            queries.run_custom_models(spark, odd_data).select("table_name", "row_count")
        )
    )
    assert row_counts.keys() == {
        "stg_branches",
        "fct_statement",
        "branch_months",
        "branch_growth",
    }
    assert row_counts["branch_growth"] == row_counts["branch_months"] > 0


@pytest.mark.parametrize(
    ("chosen", "codec"), [({}, "zstd"), ({CODEC_SETTING: "snappy"}, "snappy")]
)
def test_compression_defaults_to_zstd_unless_session_overrides(
    spark, warehouse, chosen, codec
):
    df = spark.range(3)
    with settings(spark, chosen):
        written_dfs = [
            warehouse.replace("core.a", df),
            warehouse.put_batch("core.b", 0, df),
            materialize(df),
        ]
    assert {
        path.split(".")[-2]
        for written_df in written_dfs
        for path in written_df.inputFiles()
    } == {codec}
