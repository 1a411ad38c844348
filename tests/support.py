"""Test helpers for Spark sessions, config overrides and small input tables."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.sizes import HOT_GROUP_SETTING
from tallyward.session import build_session, create_local_dataframe
from tallyward.sources.inputs import SCHEMAS

# Force small inputs through the large-table code paths: disable automatic broadcast joins and split hot groups.
LARGE_DATA_SETTINGS = {
    HOT_GROUP_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_local_session(base_dir: Path) -> SparkSession:
    spark = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_input_table(
    spark: SparkSession, name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages that ran inside the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []
    first_job_id = context.dagScheduler().numTotalJobs()
    yield stages
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # Spark evicts skipped stages from the status store first, so some stage IDs may be missing.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages.extend(map(context.statusStore().lastStageAttempt, retained_stage_ids))


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total shuffle records written by an already collected DataFrame."""

    def count_records_written(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    return count_records_written(df._jdf.queryExecution().executedPlan())
