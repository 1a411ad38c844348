"""Run data quality checks, record their results and use them as a quality gate for a load.

Failing rows stay on the executors. Only a count and a few sample keys per check are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cache, partial, reduce
from itertools import chain
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from tallyward.operators.reshape import union_all
from tallyward.quality.checks import CRITICAL, WARNING, Check, require_unique_names
from tallyward.quality.rules import RowRule, Sql
from tallyward.session import (
    JOB_ERRORS,
    error_message,
    run_in_parallel,
    create_local_dataframe,
)
from tallyward.sources.inputs import SCHEMAS
from tallyward.sources.warehouse import TableProvider, Warehouse

log = logging.getLogger(__name__)

HISTORY_TABLE = "dq.dq_results"

PASS = "pass"
FAIL = "fail"
ERROR = "error"

MAX_SAMPLE_KEYS = 5
MAX_MESSAGE_LENGTH = 200
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. On error, ``failing_rows`` is None and ``sample_keys`` holds the error message."""

    check: Check
    status: str
    failing_rows: int | None
    sample_keys: str


@dataclass(frozen=True)
class QualityReport:
    """The results of one run. Errors count as failures so that a broken check cannot go unnoticed."""

    run_ts: datetime
    results: Sequence[CheckResult]

    @property
    def run_id(self) -> str:
        return self.run_ts.astimezone(timezone.utc).strftime(RUN_ID_FORMAT)

    @property
    def passed(self) -> int:
        return sum(result.status == PASS for result in self.results)

    @property
    def critical(self) -> int:
        return self._failed(CRITICAL)

    @property
    def warnings(self) -> int:
        return self._failed(WARNING)

    @property
    def exit_code(self) -> int:
        """The quality gate's exit code: 1 if a critical check failed or could not run, otherwise 0."""
        return 1 if self.critical else 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with the history table's schema."""
        rows = [
            (
                self.run_id,
                self.run_ts,
                result.check.name,
                result.check.severity,
                result.check.description,
            )
            + (result.status, result.failing_rows, result.sample_keys)
            for result in self.results
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["dq_history"])

    def _failed(self, severity: str) -> int:
        return sum(
            result.status != PASS and result.check.severity == severity
            for result in self.results
        )


def find_failures(
    tables: TableProvider, checks: Sequence[Check], today: date
) -> DataFrame:
    """Return one row per failure, with ``check_name``, ``severity`` and ``failing_key``."""
    row_checks: dict[str, list[Check]] = defaultdict(list)
    dfs = []
    for check in checks:
        if isinstance(check.rule, RowRule):
            row_checks[check.rule.table].append(check)
        else:
            dfs.append(
                check.rule.failing_keys(tables, today).select(
                    *_check_label_columns(check), "failing_key"
                )
            )
    dfs.extend(
        _row_failures(tables.read(table), table_checks, today)
        for table, table_checks in row_checks.items()
    )
    return union_all(dfs)


def checked_tables(checks: Sequence[Check]) -> list[str]:
    """Return the target table of each check whose rule declares one."""
    return [
        check.rule.table
        for check in checks
        if isinstance(getattr(check.rule, "table", None), str)
    ]


def summarize_failures(
    failures_df: DataFrame, max_samples: int = MAX_SAMPLE_KEYS
) -> DataFrame:
    """Return each failing check's ``failing_rows`` count and its smallest keys as ``sample_keys``.

    The checks are evaluated once, and each task shuffles only a count and its own smallest keys per check.
    """
    nulls_last = F.struct(
        F.isnull("failing_key"), F.coalesce("failing_key", F.lit("NULL")).alias("key")
    )
    # Use Spark's internal top-k aggregate. The public alternative, a ranking window, cannot count in the same pass.
    smallest_keys = InternalFunction.collect_top_k(
        nulls_last, max_samples, reverse=True
    )
    return failures_df.groupBy("check_name").agg(
        F.count("*").alias("failing_rows"),
        F.array_join(F.sort_array(smallest_keys)["key"], ", ").alias("sample_keys"),
    )


def evaluate_checks(
    tables: TableProvider, checks: Sequence[Check], today: date
) -> list[CheckResult]:
    """Return the check results in input order. A check that raises is reported as an error without affecting others.

    Non-SQL checks run as one batch and are retried individually if it fails. SQL checks always run individually.
    """
    cached_tables = _CachedTables(tables)
    rule_batch = [check for check in checks if not isinstance(check.rule, Sql)]
    sql_batches = [[check] for check in checks if isinstance(check.rule, Sql)]
    rule_batch_results, *sql_batch_results = run_in_parallel(
        tables.spark,
        partial(_run_batch, cached_tables, today=today),
        [rule_batch, *sql_batches],
    )
    rule_results = iter(rule_batch_results)
    sql_results = chain.from_iterable(sql_batch_results)
    return [
        next(sql_results if isinstance(check.rule, Sql) else rule_results)
        for check in checks
    ]


def record_report(warehouse: Warehouse, report: QualityReport) -> None:
    """Append the report to the history table, creating the table if needed, and log the results."""
    warehouse.append(HISTORY_TABLE, report.to_frame(warehouse.spark).coalesce(1))
    for result in report.results:
        if result.status != PASS:
            outcome = result.status, result.failing_rows, result.sample_keys
            log.info(
                "%s (%s) %s: %s [%s]",
                result.check.name,
                result.check.severity,
                *outcome,
            )
    log.info(
        "%s: passed=%d critical=%d warnings=%d",
        report.run_id,
        report.passed,
        report.critical,
        report.warnings,
    )


def normalize_run_timestamp(run_ts: datetime | None = None) -> datetime:
    """Return the run timestamp in UTC, truncated to seconds. Naive datetimes are treated as UTC."""
    ts = run_ts or datetime.now(timezone.utc)
    ts = (
        ts.replace(tzinfo=timezone.utc)
        if ts.tzinfo is None
        else ts.astimezone(timezone.utc)
    )
    return ts.replace(microsecond=0)


def run_checks(
    warehouse: Warehouse, checks: Sequence[Check], run_ts: datetime | None = None
) -> QualityReport:
    """Run checks on the warehouse tables and record the results before the caller applies the quality gate."""
    require_unique_names(checks)
    normalized_ts = normalize_run_timestamp(run_ts)
    with warehouse.tasks_sized_for(checked_tables(checks)):
        report = QualityReport(
            normalized_ts, evaluate_checks(warehouse, checks, normalized_ts.date())
        )
    record_report(warehouse, report)
    return report


def _check_label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
    ]


def _row_failures(df: DataFrame, checks: Sequence[Check], today: date) -> DataFrame:
    """Find the failures of multiple row rules in one scan. Rows that pass every rule are filtered out at the source."""
    conditions = [check.rule.fails(today) for check in checks]
    failure_structs = [
        F.when(
            condition,
            F.struct(
                *_check_label_columns(check),
                F.col(check.rule.key).cast("string").alias("failing_key"),
            ),
        )
        for check, condition in zip(checks, conditions)
    ]
    failing_df = df.filter(reduce(or_, conditions))
    return (
        failing_df.select(F.explode(F.array(*failure_structs)).alias("failure"))
        .dropna()
        .select("failure.*")
    )


def _run_batch(
    tables: TableProvider, checks: Sequence[Check], today: date
) -> list[CheckResult]:
    if not checks:
        return []
    try:
        require_unique_names(checks)
        failures = {
            row.check_name: row
            for row in summarize_failures(
                find_failures(tables, checks, today)
            ).collect()
        }
    except JOB_ERRORS as error:
        if len(checks) > 1:
            return run_in_parallel(
                tables.spark,
                lambda check: _run_batch(tables, [check], today)[0],
                checks,
            )
        return [
            CheckResult(
                checks[0], ERROR, None, error_message(error)[:MAX_MESSAGE_LENGTH]
            )
        ]
    return [
        (
            CheckResult(
                check,
                FAIL,
                failures[check.name].failing_rows,
                failures[check.name].sample_keys,
            )
            if check.name in failures
            else CheckResult(check, PASS, 0, "")
        )
        for check in checks
    ]


class _CachedTables:
    """A per-run ``TableProvider`` wrapper that lists each table's files and creates the SQL session only once."""

    def __init__(self, tables: TableProvider) -> None:
        self.spark = tables.spark
        self.read = cache(tables.read)
        self._tables = tables
        self._session: SparkSession | None = None
        self._lock = Lock()

    def sql_session(self) -> SparkSession:
        with self._lock:
            self._session = self._session or self._tables.sql_session()
            return self._session
