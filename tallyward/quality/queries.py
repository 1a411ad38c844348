"""Entry points for running data quality checks, audits and profiles on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.plans.increments import apply_deliveries, writable_copy
from tallyward.plans.models import FCT_HOLDING, LazyModels, UnrankedModels, build
from tallyward.quality import audits, estimates, history, profiling, runner, suggestions
from tallyward.quality.changes import record_failure_changes, record_failures
from tallyward.quality.check_queries import CLIENT_CHECKS, holding_check_failures
from tallyward.quality.checks import find_config_errors, standard_checks
from tallyward.quality.custom import run_stored_checks
from tallyward.quality.quarantine import quarantine_holdings
from tallyward.sources.inputs import (
    DEFAULT_RUN_TS,
    DEFAULT_TODAY,
    RAW_COLUMNS,
    read_documents,
    read_input,
)
from tallyward.sources.warehouse import Warehouse

_RESULT_COLUMNS = ("check_name", "severity", "status", "failing_rows", "sample_keys")


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, run the standard checks, and return the history including the new run."""
    warehouse = _build_scratch_warehouse(spark, data_dir)
    warehouse.replace(runner.HISTORY_TABLE, read_input(spark, data_dir, "dq_history"))
    runner.run_checks(warehouse, standard_checks(), DEFAULT_RUN_TS)
    return warehouse.read(runner.HISTORY_TABLE)


def run_custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run user-defined SQL checks. A check that cannot run is an error, never a pass."""
    return run_stored_checks(
        _build_scratch_warehouse(spark, data_dir),
        read_input(spark, data_dir, "check_configs"),
        DEFAULT_RUN_TS,
    )


def dq_failure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing keys that are new, resolved or still failing after branch deliveries are applied."""
    warehouse = build(writable_copy(Warehouse.scratch(spark, data_dir)))
    record_failures(warehouse, standard_checks(), DEFAULT_TODAY)
    apply_deliveries(warehouse, read_documents(spark, data_dir, "csv_files"))
    return record_failure_changes(warehouse, standard_checks(), DEFAULT_TODAY)


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result row per standard check, with a shared run ID and timestamp."""
    return _run_standard_checks(spark, data_dir).select(
        "run_id", "run_ts", *_RESULT_COLUMNS
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks and return pass, critical failure and warning counts with the quality gate result."""
    return history.run_summaries(_run_standard_checks(spark, data_dir))


def dq_check_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, failure count and sample keys for each client check."""
    return _run_client_checks(spark, data_dir).select(*_RESULT_COLUMNS)


def dq_check_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-defined checks that could not run, with their error messages."""
    errors_df = run_custom_checks(spark, data_dir).filter(
        F.col("status") == runner.ERROR
    )
    return errors_df.select("config_file", "check_name", "severity", "error_message")


def dq_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the history table with previous runs, append a run of the client checks, and return the full history."""
    warehouse = Warehouse.scratch(spark)
    warehouse.append(runner.HISTORY_TABLE, read_input(spark, data_dir, "dq_history"))
    return warehouse.append(
        runner.HISTORY_TABLE, _run_client_checks(spark, data_dir)
    ).select("run_id", "run_ts", *_RESULT_COLUMNS)


def failing_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count and the five smallest failing keys for each failed holding check."""
    return runner.summarize_failures(holding_check_failures(spark, data_dir))


def check_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names, missing fields and unknown severities in stored check configs."""
    return find_config_errors(read_input(spark, data_dir, "check_configs"))


def suggest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new checks based on warehouse data and check history, ready to paste into a check config."""
    history_df = read_input(spark, data_dir, "dq_history")
    return suggestions.suggest_checks(
        _build_scratch_warehouse(spark, data_dir),
        history_df,
        standard_checks(),
        DEFAULT_TODAY,
    )


def dq_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass, critical failure and warning counts with the quality gate result for each recorded run."""
    return history.run_summaries(read_input(spark, data_dir, "dq_history"))


def dq_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's incidents with their start time, failed run count and resolution time."""
    return history.incidents(read_input(spark, data_dir, "dq_history"))


def dq_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly pass rate and mean failing row count for each check."""
    return history.weekly_trend(read_input(spark, data_dir, "dq_history"))


def dq_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs where a check's failing row count spiked above its recent baseline."""
    return history.count_spikes(read_input(spark, data_dir, "dq_history"))


def holdings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fact table into trusted and quarantine tables, listing the checks each row fails."""
    warehouse = Warehouse.scratch(spark)
    fact_df = warehouse.replace(FCT_HOLDING, LazyModels(spark, data_dir).fct_holding)
    return quarantine_holdings(warehouse, fact_df, DEFAULT_TODAY).select(
        "holding_id",
        "client_id",
        "ticker",
        "as_of_date",
        "market_value_cad",
        "failed_checks",
        "quarantined",
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile control totals between staging and the fact table per statement date."""
    models = LazyModels(spark, data_dir)
    return audits.reconcile_layers(models.stg_holdings, models.valued_holdings)


def orphan_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize assets with no matching client, by unmatched client ID and statement date."""
    models = LazyModels(spark, data_dir)
    return audits.orphan_exposure(models.valued_holdings, models.dim_client)


def currency_misstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market value misstatement in CAD caused by incorrect currency codes."""
    return audits.currency_misstatement(LazyModels(spark, data_dir).valued_holdings)


def unvalued_holding_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holdings with no market value in CAD, by statement date and root cause."""
    models = LazyModels(spark, data_dir)
    return audits.unvalued_causes(models.valued_holdings, models.stg_prices)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate prices and FX rates that cause join fan-out, and the extra fact rows each produces."""
    models = LazyModels(spark, data_dir)
    return audits.join_fanout(models.stg_holdings, models.stg_prices, models.stg_fx)


def advisor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failing clients and holdings by assigned advisor."""
    models = LazyModels(spark, data_dir)
    return audits.advisor_scorecard(
        models.valued_holdings, models.dim_client, models.dim_advisor, DEFAULT_TODAY
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank, padded and distinct counts, and the maximum length, for every raw column."""
    return profiling.profile_columns(_read_raw_tables(spark, data_dir))


def parse_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that silently parse to null, and report the most frequent one per column."""
    return profiling.profile_parse_failures(_read_raw_tables(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which clients, tickers and dates account for at least 1% of holding rows."""
    return estimates.find_heavy_hitters(
        LazyModels(spark, data_dir).stg_holdings, ["client_id", "ticker", "as_of_date"]
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate holding value quantiles per month and currency."""
    return estimates.value_quantiles(LazyModels(spark, data_dir).valued_holdings)


def sampled_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate check failure rates for the holdings delivery from a 10% sample."""
    models = LazyModels(spark, data_dir)
    return estimates.sampled_failure_rates(
        models.input("raw_holdings"), models.dim_client, DEFAULT_TODAY
    )


def _build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return build(Warehouse.scratch(spark, data_dir))


def _run_standard_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return runner.run_checks(
        _build_scratch_warehouse(spark, data_dir), standard_checks(), DEFAULT_RUN_TS
    ).to_frame(spark)


def _run_client_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    results = runner.evaluate_checks(
        UnrankedModels(spark, data_dir), standard_checks(*CLIENT_CHECKS), DEFAULT_TODAY
    )
    return runner.QualityReport(DEFAULT_RUN_TS, results).to_frame(spark)


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        f"raw_{name}": read_input(spark, data_dir, f"raw_{name}")
        for name in RAW_COLUMNS
    }
