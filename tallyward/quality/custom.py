"""Run user-defined checks stored in a table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyward.quality.checks import load_stored_checks
from tallyward.quality.runner import (
    ERROR,
    CheckResult,
    QualityReport,
    evaluate_checks,
    record_report,
    normalize_run_timestamp,
)
from tallyward.session import create_local_dataframe
from tallyward.sources.warehouse import Warehouse

_RESULT_SCHEMA = (
    "config_file string, check_name string, severity string, status string, failing_rows bigint, "
    "sample_keys string, error_message string"
)


def run_stored_checks(
    warehouse: Warehouse, configs_df: DataFrame, run_ts: datetime | None = None
) -> DataFrame:
    """Run the checks from all valid configs in ``configs_df`` as one recorded run, and return one row per check."""
    stored_checks = load_stored_checks(configs_df)
    normalized_ts = normalize_run_timestamp(run_ts)
    results = evaluate_checks(
        warehouse, [check for _, check in stored_checks], normalized_ts.date()
    )
    record_report(warehouse, QualityReport(normalized_ts, results))
    rows = [
        (config_file, *_result_to_row(result))
        for (config_file, _), result in zip(stored_checks, results)
    ]
    return create_local_dataframe(warehouse.spark, rows, _RESULT_SCHEMA)


def _result_to_row(result: CheckResult) -> tuple:
    keys_and_message = (
        (None, result.sample_keys)
        if result.status == ERROR
        else (result.sample_keys, None)
    )
    return (
        result.check.name,
        result.check.severity,
        result.status,
        result.failing_rows,
        *keys_and_message,
    )
