"""End-to-end tests for the nightly load and its CLI, from CSV input to exit code."""

from __future__ import annotations

import shutil
from datetime import timedelta

import pytest

from tallyward.cli import main
from tallyward.defects.drill import DRILL_RESULTS
from tallyward.plans import marts, models
from tallyward.plans.nightly import run_nightly_load
from tallyward.quality.changes import FAILURE_CHANGES
from tallyward.quality.checks import parse_checks
from tallyward.quality.quarantine import QUARANTINE_TABLE, TRUSTED_TABLE
from tallyward.quality.runner import HISTORY_TABLE
from tallyward.sources.inputs import DEFAULT_RUN_TS, DEFAULT_TODAY, RAW_COLUMNS
from tallyward.sources.warehouse import Warehouse
from tallyward.streaming.holdings import STREAMED_FACT_TABLE
from tests.comparison import assert_rows
from tests.sample_data import (
    START,
    WEEKDAYS,
    answer,
    make_clean_tables,
    to_csv_text,
    write_exports,
    write_rows,
)
from tests.support import make_input_table

CLEAN_TABLES = make_clean_tables()
HOLDING_COUNT = len(CLEAN_TABLES["raw_holdings"])
RUN_TS = DEFAULT_RUN_TS.isoformat()

# Number of keys corrupted by the standard defects, keyed by the check expected to detect them.
INJECTED_DEFECT_COUNTS = {
    "client_id_unique": 12,
    "client_email_present": 18,
    "client_postal_code_valid": 14,
    "client_dob_not_future": 7,
    "holding_client_fk": 15,
    "holding_currency_consistent": 22,
    "holding_quantity_positive": 9,
}


def tallyward(command: str, *flags: str, **options: object) -> int:
    return main(
        [
            command,
            *flags,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


@pytest.fixture(scope="module")
def clean_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("load")
    source = write_exports(base_dir / "source", CLEAN_TABLES)
    assert (
        tallyward(
            "run",
            "--partition-fact",
            source=source,
            warehouse=base_dir / "warehouse",
            run_ts=RUN_TS,
        )
        == 0
    )
    return base_dir / "warehouse"


@pytest.fixture
def loaded(clean_load, warehouse) -> Warehouse:
    shutil.copytree(clean_load, warehouse.root)
    return warehouse


@pytest.fixture
def parquet(tmp_path):
    def write_table(table: str, rows: list[tuple]):
        write_rows(tmp_path / table / "rows.parquet", table, rows)
        return tmp_path / table

    return write_table


def test_clean_data_passes_every_check(loaded):
    assert_rows(loaded.read(HISTORY_TABLE).groupBy("status").count(), [("pass", 14)])


def test_corrupted_export_failures_match_injected_defects(loaded, tmp_path):
    source = tmp_path / "source"
    assert tallyward("corrupt", warehouse=loaded.root, out=source) == 0
    for name in ("prices", "fx_usdcad"):
        (source / f"{name}.csv").write_text(
            to_csv_text(RAW_COLUMNS[name], CLEAN_TABLES[f"raw_{name}"])
        )
    assert tallyward("run", source=source, warehouse=loaded.root, run_ts=RUN_TS) == 1
    assert_rows(
        loaded.read(HISTORY_TABLE)
        .filter("status != 'pass'")
        .select("check_name", "failing_rows"),
        INJECTED_DEFECT_COUNTS.items(),
    )

    assert tallyward("quarantine", warehouse=loaded.root) == 0
    manifest = loaded.spark.read.json(str(source / "defect_manifest.json"))
    corrupted_ids = (
        manifest.filter("defect LIKE 'holding%'").select("defect_key").distinct()
    )
    assert_rows(
        loaded.read(QUARANTINE_TABLE).select("holding_id"),
        corrupted_ids.toDF("holding_id"),
    )
    assert loaded.read(TRUSTED_TABLE).count() == HOLDING_COUNT - corrupted_ids.count()


def test_corrupted_copies_never_overwrite_real_data(loaded, clean_load, tmp_path):
    source = write_exports(tmp_path / "source", CLEAN_TABLES)
    assert tallyward("corrupt", warehouse=loaded.root, out=source) == 2
    assert (tmp_path / "source" / "clients.csv").is_file()
    for warehouse_path in (f"{loaded.root}/.", clean_load):
        assert tallyward("drill", warehouse=loaded.root, out=warehouse_path) == 2


def test_drill_on_clean_data_detects_all_defects_without_false_positives(
    loaded, tmp_path
):
    assert (
        tallyward("drill", warehouse=loaded.root, out=tmp_path / "twin", run_ts=RUN_TS)
        == 0
    )
    results = (
        Warehouse(loaded.spark, str(tmp_path / "twin"))
        .read(DRILL_RESULTS)
        .drop("defect")
    )
    assert_rows(
        results,
        [
            (check, count, count, 0, 0, 0)
            for check, count in INJECTED_DEFECT_COUNTS.items()
        ],
    )
    assert_rows(loaded.read("raw.clients"), CLEAN_TABLES["raw_clients"])


def test_interrupted_load_completes_on_rerun(spark, warehouse, tmp_path):
    def fail_after_staging(stage: str) -> None:
        if stage == "staging":
            raise InterruptedError

    source = write_exports(tmp_path / "source", CLEAN_TABLES)
    fx_payloads = make_input_table(
        spark,
        "fx_payloads",
        [(1, START, 200, answer(*[(str(day), "1.5") for day in WEEKDAYS]))],
    )
    with pytest.raises(InterruptedError):
        run_nightly_load(
            source,
            warehouse,
            DEFAULT_RUN_TS,
            payloads=fx_payloads,
            after_stage=fail_after_staging,
        )
    assert {name.split(".")[0] for name in warehouse.names()} == {"raw", "staging"}

    restarted = Warehouse(spark, warehouse.root)
    report = run_nightly_load(
        source, restarted, DEFAULT_RUN_TS + timedelta(minutes=10), payloads=fx_payloads
    )
    assert_rows(
        restarted.read(HISTORY_TABLE).groupBy("run_id").count(), [(report.run_id, 14)]
    )
    assert_rows(
        restarted.read(models.FCT_HOLDING).groupBy("usd_cad").count(),
        [(1.5, HOLDING_COUNT)],
    )


def test_exit_code_distinguishes_job_error_from_quality_gate_failure(
    warehouse, tmp_path
):
    assert tallyward("run", source=tmp_path / "absent", warehouse=warehouse.root) == 2
    assert warehouse.names() == []


def test_custom_checks_accept_layer_qualified_table_names(loaded, tmp_path):
    query = "SELECT holding_id AS failing_key FROM core.fct_holding WHERE quantity < 3"
    (tmp_path / "own.yml").write_text(
        f"- {{name: tiny, severity: critical, description: Too small., query: {query}}}"
    )
    assert tallyward("check", warehouse=loaded.root, checks=tmp_path / "own.yml") == 1
    assert_rows(
        loaded.read(HISTORY_TABLE).filter("check_name = 'tiny'").select("sample_keys"),
        [("H000000, H000001",)],
    )


def test_stored_check_lists_record_failures_without_failing_job(loaded, parquet):
    configs = parquet(
        "check_configs",
        [("own.yml", "always", "critical", "Fails.", "SELECT 1 AS failing_key")],
    )
    assert tallyward("check-lists", warehouse=loaded.root, configs=configs) == 0
    assert_rows(
        loaded.read(HISTORY_TABLE).filter("status = 'fail'").select("check_name"),
        [("always",)],
    )


def test_suggestions_are_printed_as_a_check_list(loaded, capsys):
    assert tallyward("suggest", warehouse=loaded.root) == 0
    assert "dim_client_email_unique" in [
        check.name for check in parse_checks(capsys.readouterr().out)
    ]


def test_all_marts_are_published(loaded):
    assert tallyward("publish", warehouse=loaded.root) == 0
    assert {model.name for model in marts.get_report_models(DEFAULT_TODAY)} <= set(
        loaded.names()
    )
    firm_totals = loaded.read("marts.branch_aum_rollup").filter("level = 'firm'")
    latest_date_by_client = dict(
        sorted((row[1], row[6]) for row in CLEAN_TABLES["raw_holdings"])
    )
    current_holdings = [
        row
        for row in CLEAN_TABLES["raw_holdings"]
        if row[6] == latest_date_by_client[row[1]]
    ]
    expected_aum = sum(
        int(row[3]) * 50 * (1.25 if row[5] == "USD" else 1) for row in current_holdings
    )
    assert_rows(
        firm_totals.select("clients", "holdings", "aum_cad"),
        [(600, len(current_holdings), expected_aum)],
    )


def test_later_deliveries_and_fx_revisions_update_warehouse(loaded, parquet):
    files = parquet("csv_files", [(1, "clients.csv", START, "client_id\nNEW\n")])
    assert tallyward("merge-clients", warehouse=loaded.root, files=files) == 0
    assert loaded.read(models.DIM_CLIENT).count() == 601

    revision = parquet(
        "fx_payloads", [(1, START, 200, answer((str(WEEKDAYS[0]), "1.5")))]
    )
    assert tallyward("restate", warehouse=loaded.root, payloads=revision) == 0
    rows_per_rate = loaded.read(models.FCT_HOLDING).groupBy("usd_cad").count()
    assert_rows(
        rows_per_rate, [(1.5, HOLDING_COUNT // 3), (1.25, HOLDING_COUNT * 2 // 3)]
    )


def test_trained_model_scores_later_loads(loaded, parquet):
    labels = parquet("defect_manifest", [("holding_quantity_slip", "H000099")])
    assert tallyward("score", warehouse=loaded.root) == 2
    assert tallyward("train", warehouse=loaded.root, manifest=labels) == 0
    assert tallyward("score", warehouse=loaded.root) == 0
    assert (
        loaded.read("ml.slip_scores").filter("score BETWEEN 0 AND 1").count()
        == HOLDING_COUNT
    )


def test_stream_resumes_from_checkpoint(loaded, parquet):
    input_dir = parquet("raw_holdings", CLEAN_TABLES["raw_holdings"][:10])
    for _ in range(2):
        assert (
            tallyward(
                "stream", job="valuation", arrivals=input_dir, warehouse=loaded.root
            )
            == 0
        )
    assert loaded.read(STREAMED_FACT_TABLE).filter("market_value_cad > 0").count() == 10


def test_land_supports_custom_delimiters(warehouse, tmp_path):
    for name, sep in (("fees", ";"), ("notes", "\t"), ("plain", ",")):
        (tmp_path / f"{name}.csv").write_text(f"a{sep}b\n1{sep}2\n")
    assert (
        tallyward(
            "land", source=tmp_path, warehouse=warehouse.root, sep=r"fees=; notes=\t"
        )
        == 0
    )
    assert [warehouse.read(name).first() for name in warehouse.names()] == [
        ("1", "2")
    ] * 3


def test_delivery_failures_are_reported_as_new_then_persisting(loaded, parquet):
    text = to_csv_text(
        ["client_id", "postal_code", "advisor_id"],
        [("NEW", "K1A 0B1", CLEAN_TABLES["raw_advisors"][0][0])],
    )
    files = parquet("csv_files", [(1, "clients.csv", START, text)])
    assert tallyward("deliver", warehouse=loaded.root, files=files) == 0
    for change_kind in ("new", "persisting"):
        assert tallyward("changes", warehouse=loaded.root, run_ts=RUN_TS) == 0
        changes = loaded.read(FAILURE_CHANGES).select(
            "check_name", "failing_key", "change_kind"
        )
        assert_rows(changes, [("client_email_present", "NEW", change_kind)])
