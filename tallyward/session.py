"""Helpers for creating and isolating Spark sessions and running jobs in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_PARALLEL_JOBS = 8

# Stateful streams keep state for every ID. Use RocksDB so that it does not have to fit in the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress reports would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# These settings do not affect results; the library also works in a session created without them.
JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates hundreds of classes. Caching them avoids repeated compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds its own classes, and per-session class loaders would prevent sharing the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Use a shuffled hash join to avoid sorting the holdings when every lookup partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Keep user SQL consistent across sessions: invalid operations raise instead of returning null, and dates use UTC.
USER_SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Exceptions caused by invalid data or definitions. Spark surfaces some runtime errors as raw Java exceptions.
JOB_ERRORS = (PySparkException, Py4JJavaError, ValueError, TypeError)

T = TypeVar("T")
R = TypeVar("R")


def build_session(
    name: str = "tallyward",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session for a job. Resource sizing is left to ``spark-submit`` unless given in ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**JOB_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def isolated_session(spark: SparkSession) -> SparkSession:
    """Return a session for user SQL that inherits the configuration of ``spark`` but has its own temporary views."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **USER_SQL_SETTINGS}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class by its fully qualified name, avoiding a classpath search for each package segment."""
    return getattr(spark._jvm, name)


def dataframe_from_plan(spark: SparkSession, plan: JavaObject) -> DataFrame:
    """Create a DataFrame bound to ``spark`` from a logical plan or subplan."""
    dataset_class = java_class(spark, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def run_in_parallel(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle.

    Results preserve the order of ``items``. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def error_message(error: Exception) -> str:
    """Return the exception message without the Java stack trace."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or "").strip() or type(error).__name__


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as check results or model weights, without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
