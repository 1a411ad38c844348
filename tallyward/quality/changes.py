"""Track changes in failing keys between loads, so new failures are visible even if the quality gate already fails."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.values import total
from tallyward.quality.checks import Check
from tallyward.quality.runner import checked_tables, find_failures
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILING_KEYS = "dq.failing_keys"
FAILURE_CHANGES = "dq.failure_changes"

_FAILURE_COLUMNS = ("check_name", "severity", "failing_key")


def record_failures(warehouse: Warehouse, checks: Sequence[Check], today: date) -> None:
    """Store failure counts per check and key as the baseline for the next load."""
    counts = (
        find_failures(warehouse, checks, today)
        .groupBy(*_FAILURE_COLUMNS)
        .agg(F.count("*").alias("failures"))
    )
    with warehouse.tasks_sized_for(checked_tables(checks)):
        warehouse.replace(FAILING_KEYS, counts)


def record_failure_changes(
    warehouse: Warehouse, checks: Sequence[Check], today: date
) -> DataFrame:
    """Store and return current and previous failing keys, classified as ``new``, ``resolved`` or ``persisting``.

    Key comparison is null-safe. The current failures replace the baseline. If no baseline exists, all are ``new``.
    """
    failures = find_failures(warehouse, checks, today).withColumn(
        "failures", F.lit(None).cast("long")
    )
    if warehouse.exists(FAILING_KEYS):
        failures = failures.unionByName(warehouse.read(FAILING_KEYS))
    is_current = F.col("failures").isNull()
    before = F.col("failures_before")
    after = F.col("failures_after")
    compared = failures.groupBy("check_name", "failing_key").agg(
        total("failures").alias("failures_before"),
        F.count_if(is_current).alias("failures_after"),
        F.max_by("severity", is_current).alias("severity"),
    )
    kind = (
        F.when(before == 0, "new")
        .when(after == 0, "resolved")
        .otherwise("persisting")
        .alias("change_kind")
    )
    with warehouse.tasks_sized_for(checked_tables(checks)):
        changes = warehouse.replace(
            FAILURE_CHANGES, compared.select(*_FAILURE_COLUMNS, before, after, kind)
        )
    warehouse.replace(
        FAILING_KEYS,
        changes.filter(after > 0).select(*_FAILURE_COLUMNS, after.alias("failures")),
    )
    for check_name, change_kind, key_count in sorted(
        changes.groupBy("check_name", "change_kind").count().collect()
    ):
        log.info("%s: %d keys %s", check_name, key_count, change_kind)
    return changes
