"""Analyze check result history: run summaries, weekly trends, incidents and failure spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.values import utc_date
from tallyward.operators.ordering import forward_fill, with_lookback_columns
from tallyward.quality.checks import CRITICAL, WARNING
from tallyward.quality.runner import ERROR, FAIL, PASS


def _has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def run_summaries(history_df: DataFrame) -> DataFrame:
    """Return pass and failure counts per run, and whether its quality gate failed. Errors count as failures.

    Failures with an unrecognized severity do not fail the gate and are reported as ``unclassified``.
    """
    is_failure = _has_status(FAIL, ERROR)
    result_count = F.count("*")
    failure_count = F.count_if(is_failure)
    critical_count = F.count_if(is_failure & (F.col("severity") == CRITICAL))
    warning_count = F.count_if(is_failure & (F.col("severity") == WARNING))
    return history_df.groupBy("run_id").agg(
        F.min("run_ts").alias("run_ts"),
        result_count.alias("results"),
        (result_count - failure_count).alias("passed"),
        critical_count.alias("critical"),
        warning_count.alias("warning"),
        (failure_count - critical_count - warning_count).alias("unclassified"),
        (critical_count > 0).alias("run_failed"),
    )


def weekly_trend(history_df: DataFrame) -> DataFrame:
    """Return each check's pass rate and mean failing row count per UTC week, with the previous week's mean."""
    pass_count = F.count_if(_has_status(PASS))
    weekly_df = history_df.groupBy(
        "check_name", F.trunc(utc_date("run_ts"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("results"),
        pass_count.alias("passes"),
        F.count_if(_has_status(FAIL)).alias("fails"),
        F.count_if(_has_status(ERROR)).alias("errors"),
        (pass_count / F.count("*")).alias("pass_rate"),
        F.avg("failing_rows").alias("mean_failing_rows"),
    )
    previous_week_window = (
        Window.partitionBy("check_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_df.withColumn(
        "previous_mean_failing_rows",
        F.max("mean_failing_rows").over(previous_week_window),
    )


def incidents(history_df: DataFrame) -> DataFrame:
    """Group each check's consecutive failed or errored runs into incidents. ``resolved_at`` is null while open."""
    runs_df = history_df.groupBy("check_name", "run_ts").agg(
        F.bool_or(_has_status(FAIL, ERROR)).alias("bad"),
        F.bool_or(_has_status(ERROR)).alias("broke"),
        F.max(F.when(_has_status(FAIL), F.col("failing_rows"))).alias("failing_rows"),
    )
    # Gaps and islands: failed or errored runs that share the same next passing run form one incident.
    passed_at = F.when(~F.col("bad"), F.col("run_ts"))
    filled_df = forward_fill(
        runs_df, passed_at, [F.desc("run_ts")], "resolved_at", by=["check_name"]
    )
    return (
        filled_df.filter("bad")
        .groupBy("check_name", "resolved_at")
        .agg(
            F.min("run_ts").alias("started_at"),
            F.max("run_ts").alias("last_bad_at"),
            F.count("*").alias("bad_runs"),
            F.count_if("broke").alias("error_runs"),
            F.max("failing_rows").alias("peak_failing_rows"),
        )
        .select(
            "check_name",
            "started_at",
            "last_bad_at",
            "resolved_at",
            "bad_runs",
            "error_runs",
            "peak_failing_rows",
        )
    )


def count_spikes(
    history_df: DataFrame,
    factor: float = 3,
    lookback: int = 10,
    min_prior_runs: int = 3,
) -> DataFrame:
    """Return runs where a check's failing row count exceeds ``factor`` times the median of its recent failed runs."""
    failed_runs_df = (
        history_df.filter(_has_status(FAIL) & F.col("failing_rows").isNotNull())
        .groupBy("check_name", "run_ts")
        .agg(F.max("failing_rows").alias("failing_rows"))
    )

    def collect_prior_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": F.sort_array(
                F.collect_list("failing_rows").over(window.rowsBetween(-lookback, -1))
            )
        }

    lookback_df = with_lookback_columns(
        failed_runs_df, ["check_name"], ["run_ts"], collect_prior_counts, reach=lookback
    )
    num_prior = F.size("earlier")
    median_low, median_high = (
        F.get("earlier", F.floor(index / 2).cast("int")).cast("double")
        for index in (num_prior - 1, num_prior)
    )
    return (
        lookback_df.filter(num_prior >= min_prior_runs)
        .select(
            "check_name",
            "run_ts",
            "failing_rows",
            ((median_low + median_high) / 2).alias("baseline"),
        )
        .filter(F.col("failing_rows") > factor * F.col("baseline"))
    )
