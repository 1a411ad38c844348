"""Read corpus tables and locate tokenizer vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.skew import repartition_small_scan

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    columns = COLUMNS[table]
    return repartition_small_scan(
        spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns), columns[0]
    )


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. Only the driver reads it; executors receive its contents by broadcast."""
    return os.path.join(directory or os.environ[TOKENIZER_FOLDER_VARIABLE], name)
