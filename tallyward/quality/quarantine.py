"""Split the fact table into trusted and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import join_matching_names
from tallyward.operators.sieve import sparse_join
from tallyward.plans.models import FCT_HOLDING
from tallyward.quality.checks import CRITICAL, Check, standard_checks
from tallyward.quality.rules import RowRule, Unique
from tallyward.session import run_in_parallel
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import Warehouse

TRUSTED_TABLE = "core.trusted_holdings"
QUARANTINE_TABLE = "dq.quarantined_holdings"


def with_failed_checks(
    df: DataFrame, checks: Sequence[Check], today: date
) -> DataFrame:
    """Add ``failed_checks``: the sorted, comma-separated names of the checks that each row fails.

    Every row with a duplicate key fails the uniqueness check. Only rows that may have such a key are shuffled.
    """
    flagged_df, failure_conditions = df, {}
    for check in sorted(checks, key=lambda check: check.name):
        if isinstance(check.rule, RowRule):
            failure_conditions[check.name] = check.rule.fails(today)
        elif isinstance(check.rule, Unique):
            # Wrap the join key in a struct to make the join null-safe.
            join_key = F.struct(check.rule.key)
            flag_column = f"_repeated_{len(failure_conditions)}"
            duplicates_df = materialize(check.rule.repeated(df)).select(
                join_key.alias("_key"), F.lit(True).alias(flag_column)
            )
            flagged_df = sparse_join(
                flagged_df.withColumn("_key", join_key), duplicates_df, ["_key"]
            )
            failure_conditions[check.name] = F.col(flag_column)
        else:
            raise ValueError(f"check {check.name!r} cannot be traced to single rows")
    return flagged_df.select(
        *df.columns, join_matching_names(failure_conditions).alias("failed_checks")
    )


def quarantine_holdings(
    warehouse: Warehouse, fact_df: DataFrame, today: date
) -> DataFrame:
    """Overwrite the trusted and quarantine tables, and return their union with a ``quarantined`` flag.

    Applies every critical check on the fact table. No rows are corrected or dropped.
    """
    checks = [
        check
        for check in standard_checks()
        if check.severity == CRITICAL and check.rule.table == FCT_HOLDING
    ]
    checked_df = with_failed_checks(fact_df, checks, today)
    is_valid = F.col("failed_checks") == ""
    outputs = {
        TRUSTED_TABLE: checked_df.filter(is_valid).drop("failed_checks"),
        QUARANTINE_TABLE: checked_df.filter(~is_valid),
    }
    trusted_df, quarantined_df = run_in_parallel(
        warehouse.spark, lambda table: warehouse.replace(table, outputs[table]), outputs
    )
    return (
        trusted_df.withColumn("failed_checks", F.lit(""))
        .unionByName(quarantined_df)
        .withColumn("quarantined", ~is_valid)
    )
