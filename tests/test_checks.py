from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tallyward import crosscheck
from tallyward.plans import models, staging
from tallyward.quality import queries, rules
from tallyward.quality.check_queries import (
    client_check_failures,
    holding_check_failures,
)
from tallyward.quality.checks import (
    CRITICAL,
    WARNING,
    Check,
    parse_checks,
    standard_checks,
)
from tallyward.quality.runner import (
    HISTORY_TABLE,
    CheckResult,
    QualityReport,
    evaluate_checks,
    run_checks,
    summarize_failures,
)
from tallyward.quality.suggestions import suggest_checks
from tallyward.session import create_local_dataframe
from tallyward.sources.warehouse import Warehouse, plain_name
from tests.comparison import assert_rows, assert_same_rows, connect, fetch
from tests.sample_data import make_clean_tables, write_tables
from tests.support import (
    make_input_table,
    get_query_plan,
    settings,
    count_shuffled_rows,
)

TODAY = date(2026, 1, 20)
LOTS_TABLE = "core.lots"


@pytest.fixture(scope="module")
def lots(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse with lots, owners and FX rates published on 1 and 15 January."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("lots")), catalog=True)
    rows = [
        ("a", "C1", 1.0, date(2026, 1, 10)),
        ("b", "C2", 2.0, date(2026, 1, 19)),
        ("b", None, math.nan, date(2026, 1, 20)),
        (None, "c1", 2.5, date(2026, 1, 23)),
        (None, "C1", None, None),
    ]
    warehouse.replace(
        LOTS_TABLE,
        create_local_dataframe(
            spark, rows, "id string, owner string, value double, day date"
        ),
    )
    warehouse.replace(
        "core.owners",
        create_local_dataframe(
            spark, [("C1",), ("C1",), ("C2",), (None,)], "owner string"
        ),
    )
    raw_fx_df = make_input_table(
        spark, "raw_fx_usdcad", [("2026-01-01", "1.3"), ("2026-01-15", "1.4")]
    )
    warehouse.replace(models.STG_FX, staging.stg_fx(raw_fx_df))
    return warehouse


def get_check_outcomes(tables, *check_rules: rules.Rule) -> list[tuple]:
    checks = [
        Check(f"check_{index}", CRITICAL, "For the test.", rule)
        for index, rule in enumerate(check_rules)
    ]
    return [
        (result.status, result.failing_rows, result.sample_keys)
        for result in evaluate_checks(tables, checks, TODAY)
    ]


def test_standard_checks_have_ten_critical_and_four_warning_checks():
    checks = standard_checks()
    assert sorted(check.severity for check in checks) == [CRITICAL] * 10 + [WARNING] * 4
    assert parse_checks(json.dumps([check.to_config() for check in checks])) == checks


@pytest.mark.parametrize(
    "changes",
    [
        [{}, {}],
        [{"severity": "Critical"}],
        [{"name": None}],
        [{"description": ""}],
        [{"query": None}],
        [{"rule": {"kind": "row_count", "table": LOTS_TABLE}}],
        [{"query": None, "rule": {"kind": "telepathy"}}],
        [{"query": None, "rule": {"kind": "unique", "table": LOTS_TABLE}}],
    ],
)
def test_parse_checks_rejects_invalid_config(changes):
    valid_config = {
        "name": "n",
        "severity": WARNING,
        "description": "d",
        "query": "SELECT 1 AS failing_key",
    }
    with pytest.raises(ValueError):
        parse_checks(json.dumps([{**valid_config, **change} for change in changes]))


def test_each_rule_type_detects_failures(lots, either_route):
    union_sql = "TABLE lots UNION ALL TABLE lots"
    expected = [
        (rules.NotNull(LOTS_TABLE, "id", "owner"), 1, "b"),
        (rules.Condition(LOTS_TABLE, "id", "value > 1"), 3, "b, b, NULL"),
        (rules.NotInFuture(LOTS_TABLE, "day", "day"), 1, "2026-01-23"),
        (rules.InRange(LOTS_TABLE, "id", "value", 1.0, 2.0), 2, "b, NULL"),
        (rules.Matches(LOTS_TABLE, "owner", "owner", "C[0-9]"), 1, "c1"),
        (rules.OneOf(LOTS_TABLE, "owner", "owner", ["C1"]), 2, "C2, c1"),
        (rules.Unique(LOTS_TABLE, "id"), 2, "b, NULL"),
        (rules.References(LOTS_TABLE, "owner", "owner", "core.owners"), 2, "c1, NULL"),
        (rules.FreshRate(LOTS_TABLE, "day", "day", models.STG_FX, 4), 1, "2026-01-20"),
        (
            rules.FreshRate(
                LOTS_TABLE, "day", "day", models.STG_FX, 4, within_gaps=True
            ),
            2,
            "2026-01-10, 2026-01-20",
        ),
        (rules.RowCount(LOTS_TABLE, 5, 5), 0, ""),
        (rules.RowCount(LOTS_TABLE, min=6), 1, "row_count"),
        (rules.FailureBudget(rules.Unique(LOTS_TABLE, "id"), 2), 0, ""),
        (rules.FailureBudget(rules.Unique(LOTS_TABLE, "id"), 1), 1, "failure_budget"),
        (rules.Sql("SELECT id AS failing_key FROM core.lots WHERE false"), 0, ""),
        (
            rules.Sql(f"WITH t AS ({union_sql}) SELECT id AS failing_key FROM t;"),
            10,
            "a, a, b, b, b",
        ),
    ]
    actual = get_check_outcomes(lots, *[rule for rule, _, _ in expected])
    assert actual == [
        ("fail" if count else "pass", count, keys) for _, count, keys in expected
    ]


@pytest.mark.parametrize(
    ("today", "client_rows", "expected"),
    [
        (date(1970, 1, 3), (3, 3), []),
        (
            date(1970, 1, 2),
            (1, 2),
            [
                ("client_dob_not_future", "C00002"),
                ("client_row_count_plausible", "row_count"),
            ],
        ),
    ],
)
def test_current_date_and_client_row_count_bounds_are_configurable(
    spark, tmp_path, today, client_rows, expected
):
    failures_df = client_check_failures(
        spark, write_tables(tmp_path, make_clean_tables(3)), today, client_rows
    )
    assert_rows(failures_df.drop("severity"), expected)


def test_invalid_check_reports_error_without_affecting_other_checks(spark, lots):
    invalid_rules = [
        rules.NotNull("core.absent", "id", "id"),
        rules.NotNull(LOTS_TABLE, "id", "absent"),
        rules.Condition(LOTS_TABLE, "id", "raise_error(id) IS NULL"),
        rules.Sql("SELEKT 1"),
        rules.Sql("SELECT id FROM lots"),
        rules.Sql("SELECT CAST(id AS INT) AS failing_key FROM lots"),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        *errors, valid_outcome = get_check_outcomes(
            lots, *invalid_rules, rules.NotNull(LOTS_TABLE, "id", "owner")
        )
    assert [error[:2] for error in errors] == [("error", None)] * len(invalid_rules)
    assert all(1 <= len(message) <= 200 for _, _, message in errors)
    assert valid_outcome == ("fail", 1, "b")


def test_sql_checks_never_execute_ddl_or_dml(lots):
    commands = [
        "DROP VIEW core.lots",
        "DROP TABLE lots",
        "SELECT 1 AS failing_key; DROP VIEW core.lots",
        "BEGIN DROP VIEW core.lots; END",
        "EXECUTE IMMEDIATE 'DROP VIEW core.lots'",
        f"WITH t AS (SELECT 1 AS id) INSERT OVERWRITE DIRECTORY '{lots.path(LOTS_TABLE)}' USING parquet TABLE t",
    ]
    assert {
        status for status, _, _ in get_check_outcomes(lots, *map(rules.Sql, commands))
    } == {"error"}
    assert lots.spark.table(LOTS_TABLE).count() == 5


@pytest.mark.parametrize(
    ("severity", "status", "summary"),
    [
        (CRITICAL, "pass", (1, 0, 0, 0)),
        (CRITICAL, "fail", (0, 1, 0, 1)),
        (CRITICAL, "error", (0, 1, 0, 1)),
        (WARNING, "fail", (0, 0, 1, 0)),
        (WARNING, "error", (0, 0, 1, 0)),
    ],
)
def test_only_critical_checks_fail_a_run(severity, status, summary):
    result = CheckResult(
        Check("c", severity, "For the test.", rules.RowCount(LOTS_TABLE)),
        status,
        None,
        "",
    )
    report = QualityReport(datetime.now(timezone.utc), [result])
    assert (
        report.passed,
        report.critical,
        report.warnings,
        report.exit_code,
    ) == summary


def test_each_run_is_appended_to_history_in_utc(warehouse):
    check = Check(
        "absent", CRITICAL, "Reads a missing table.", rules.RowCount(LOTS_TABLE)
    )
    local_run_time = datetime(2026, 1, 20, 22, tzinfo=timezone(timedelta(hours=-5)))
    for minutes in (0, 10):
        run_checks(warehouse, [check], local_run_time + timedelta(minutes=minutes))
    history_df = warehouse.read(HISTORY_TABLE).select(
        "run_id", "status", "failing_rows"
    )
    assert_rows(
        history_df,
        [("20260121T030000Z", "error", None), ("20260121T031000Z", "error", None)],
    )


def test_standard_run_appends_to_existing_history(spark, odd_data):
    report_sql = crosscheck.load_statements()["dq_report"]
    expected = fetch(
        connect(odd_data),
        f"SELECT * EXCLUDE (description) FROM dq_history UNION ALL FROM ({report_sql})",
    )
    assert_same_rows(
        queries.run_quality_checks(spark, odd_data).drop("description").toArrow(),
        expected,
    )


def test_custom_check_failure_counts_match_reference_engine(spark, small_data):
    conn = connect(small_data)
    statements = crosscheck.load_statements()
    for model in map(plain_name, models.MODEL_NAMES):
        conn.execute(f"CREATE VIEW {model} AS {statements[model]}")
    sql_by_check = {
        (file, name): sql
        for file, name, _, _, sql in conn.sql("FROM check_configs").fetchall()
    }

    results = queries.run_custom_checks(spark, small_data).collect()
    assert {result.status for result in results} == {"pass", "fail", "error"}
    invalid_files = {
        row.config_file
        for row in queries.check_config_validation(spark, small_data).collect()
    }
    assert sorted(result[:2] for result in results) == sorted(
        key for key in sql_by_check if key[0] not in invalid_files
    )
    for result in results:
        if result.status == "error":
            assert (
                result.error_message
                and result.failing_rows is None
                and result.sample_keys is None
            )
        else:
            assert result.failing_rows == len(
                conn.sql(sql_by_check[result[:2]]).fetchall()
            )


def test_suggestions_are_valid_check_configs(spark, small_data):
    suggestions = queries.suggest_checks(spark, small_data).collect()
    assert {"in_range", "matches", "one_of", "unique", "row_count"} <= {
        row.kind for row in suggestions
    }
    checks = parse_checks("\n".join(f"- {row.config}" for row in suggestions))
    results = evaluate_checks(
        models.build(Warehouse.scratch(spark, small_data)), checks, date(2026, 9, 18)
    )
    assert [result.failing_rows for result in results] == [
        row.failing_rows for row in suggestions
    ]


def test_suggestions_cover_old_runs_small_tables_and_large_value_sets_and_flag_small_samples(
    spark, warehouse
):
    warehouse.replace(
        "core.wide",
        spark.range(600).select(
            F.format_string("code %d", F.col("id") % 60).alias("code")
        ),
    )
    warehouse.replace("core.tiny", spark.range(3))
    old_run = (
        "r",
        datetime(2020, 1, 1, tzinfo=timezone.utc),
        "client_email_present",
        WARNING,
        None,
        "fail",
        10,
        "",
    )
    existing_checks = [
        Check(
            "client_email_present",
            WARNING,
            "For the test.",
            rules.NotNull("core.wide", "code", "code"),
        )
    ]
    history_df = make_input_table(spark, "dq_history", [old_run])
    key_columns = {"core.wide": "code", "core.tiny": "id"}
    suggestions = {
        row.check_name: row
        for row in suggest_checks(
            warehouse, history_df, existing_checks, TODAY, key_columns
        ).collect()
    }

    assert (
        json.loads(suggestions["client_email_present_budget"].config)["rule"]["max"]
        == 15
    )
    assert (
        len(json.loads(suggestions["wide_code_one_of"].config)["rule"]["values"]) == 60
    )
    names = ("client_email_present_budget", "tiny_id_in_range", "wide_code_one_of")
    evidence = [
        (suggestions[name].observations, suggestions[name].thin_evidence)
        for name in names
    ]
    assert evidence == [(1, True), (3, True), (600, False)]


def test_suggestions_infer_patterns_from_distinct_values(spark, warehouse, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_replace = F.regexp_replace
    counting_udf = F.udf(lambda text: call_count.add(1) or text, "string")
    monkeypatch.setattr(
        F,
        "regexp_replace",
        lambda column, *args: original_replace(counting_udf(column), *args),
    )
    warehouse.replace(
        "core.codes",
        spark.range(30_000).select(
            F.format_string("K%d", F.col("id") % 600).alias("code")
        ),
    )
    suggestions_df = suggest_checks(
        warehouse,
        make_input_table(spark, "dq_history", []),
        [],
        TODAY,
        {"core.codes": "code"},
    )
    assert_rows(
        suggestions_df.filter("kind = 'matches'").select("description"),
        [("Nearly all values are shaped like A9.",)],
    )
    assert 600 <= call_count.value < 10 * 600


def test_failing_keys_are_counted_and_sampled_before_shuffle(spark):
    failures_df = spark.range(0, 100_000, 1, 4).selectExpr(
        "string(id % 2) AS check_name", "string(id) AS failing_key"
    )
    summary_df = summarize_failures(failures_df)
    assert sorted(summary_df.collect())[0] == ("0", 50_000, "0, 10, 100, 1000, 10000")
    assert count_shuffled_rows(summary_df) == 4 * 2


def test_holding_checks_share_one_materialized_fact_table(spark, small_data):
    failures_df = holding_check_failures(spark, small_data)
    assert "Join" not in get_query_plan(failures_df)
    assert len({file.rpartition("/")[0] for file in failures_df.inputFiles()}) == 1


def test_only_checks_that_cannot_run_are_listed_as_errors(spark, tmp_path):
    statements = {
        "broken": "SELECT absent AS failing_key",
        "sound": "SELECT 1 AS failing_key FROM core.fct_holding",
    }
    configs = [
        ("own.yml", name, WARNING, "For the test.", sql)
        for name, sql in statements.items()
    ]
    (error,) = queries.dq_check_error(
        spark, write_tables(tmp_path, {"check_configs": configs})
    ).collect()
    assert error.check_name == "broken" and "absent" in error.error_message
