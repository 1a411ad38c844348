"""Table size estimates for broadcast decisions and task sizing.

Spark estimates sizes in compressed bytes, and duplicate rows compress to almost nothing. The safeguards here
therefore also use source row counts, which Parquet stores in its footers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyward.session import dataframe_from_plan, java_class

HOT_GROUP_SETTING = "spark.tallyward.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000

TASK_BYTES_SETTING = "spark.tallyward.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20

# Minimum size of a row in a broadcast hash table.
_BROADCAST_BYTES_PER_ROW = 32
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION = 4
# Above this partition count Spark uses a sort-based shuffle, which can spill, so tasks first grow by _TASK_GROWTH times.
_UNSORTED_PARTITIONS = 200
_TASK_GROWTH = 8


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count at which a group is too large for a single task."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_bytes(spark: SparkSession) -> int:
    """Return the number of compressed bytes that one task can group or sort in memory."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job."""
    return _estimate_plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def count_source_rows(rows: DataFrame) -> int:
    """Return the total row count of the source tables of ``rows``. Counts are read from footers and cached."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    plans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        _count_rows(
            _PlanLeaf(
                plan.semanticHash(), _estimate_plan_bytes(plan), plan, rows.sparkSession
            )
        )
        for plan in plans
    )


def allows_broadcasts(spark: SparkSession) -> bool:
    return _broadcast_threshold(spark) >= 0


def is_auto_broadcastable(rows: DataFrame) -> bool:
    """Return True if Spark would broadcast ``rows`` without a hint."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return True if ``rows`` fits the session's broadcast threshold by both estimated size and row count."""
    return is_auto_broadcastable(rows) and count_source_rows(
        rows
    ) * _BROADCAST_BYTES_PER_ROW <= _broadcast_threshold(rows.sparkSession)


def task_count(rows: DataFrame) -> int:
    """Choose a partition count for a shuffle of ``rows`` that adaptive query execution (AQE) must not coalesce.

    AQE coalesces by compressed size, so it could assign any number of identical rows to one task.
    """
    spark = rows.sparkSession
    max_tasks = shuffle_partitions(spark)
    target_tasks = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(rows) // MIN_SPLIT_BYTES
    )
    return (
        max_tasks
        if target_tasks >= max_tasks
        else min(
            max(target_tasks, count_source_rows(rows) // hot_group_rows(spark)),
            max_tasks,
        )
    )


@contextmanager
def bounded_tasks(spark: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily limit partition sizes so that grouping or joining ``tables`` does not spill.

    Spark sizes partitions by compressed bytes, but ids and amounts expand more than tenfold in memory. Settings that
    already produce smaller tasks are kept, and overridden settings are restored on exit.
    """
    conf = spark._jsparkSession.sessionState().conf()
    target_bytes = task_bytes(spark)
    num_tasks = sum(map(estimated_bytes, tables)) * _SHUFFLE_EXPANSION // target_bytes
    num_partitions = max(
        min(num_tasks, _UNSORTED_PARTITIONS),
        num_tasks // _TASK_GROWTH,
        conf.numShufflePartitions(),
    )
    parse_bytes = java_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    overrides = {
        key: min(target_bytes, parse_bytes(spark.conf.get(key))) for key in size_keys
    }
    overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
        num_partitions
    )
    original_settings = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class _PlanLeaf:
    """Cache key for a plan leaf. Scans with equal semantic hash (``place``) and size count as the same table."""

    place: int
    size: int
    plan: JavaObject = field(compare=False)
    spark: SparkSession = field(compare=False)


@lru_cache(maxsize=64)
def _count_rows(leaf: _PlanLeaf) -> int:
    max_rows = leaf.plan.maxRows()
    if max_rows.isDefined():
        return max_rows.get()
    # Unlike ``DataFrame.count``, this runs in a single stage with no shuffle.
    return (
        dataframe_from_plan(leaf.spark, leaf.plan)
        .select()
        ._jdf.queryExecution()
        .toRdd()
        .count()
    )


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
