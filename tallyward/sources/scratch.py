"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.filesystem import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CODEC_SETTING = "spark.sql.parquet.compression.codec"


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec or Zstandard, which compresses IDs and amounts far better than Spark's default."""
    return spark.conf.get(CODEC_SETTING, "zstd")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyward-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory. It is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"
    filesystem, hadoop_path = resolve(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back, avoiding recomputation in plans that use it several times."""
    path = f"{create_scratch_dir(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path, compression=get_parquet_codec(rows.sparkSession))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
