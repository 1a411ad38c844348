"""Schemas and readers for the input tables, stored as one Parquet file or directory per table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tallyward.operators.skew import repartition_small_scan

# The built-in queries use this fixed timestamp as the current time so that their results are reproducible.
DEFAULT_RUN_TS = datetime(2026, 9, 18, 22, tzinfo=timezone.utc)
DEFAULT_TODAY = DEFAULT_RUN_TS.date()

# Cap the micro-batch size to limit the progress lost if a stream fails while processing a backlog.
BYTES_PER_BATCH = 256 << 30

# Columns of the five source exports. All are ingested as strings.
RAW_COLUMNS = {
    "advisors": ("advisor_id", "advisor_name", "branch"),
    "clients": (
        "client_id",
        "first_name",
        "last_name",
        "email",
        "postal_code",
        "province",
        "date_of_birth",
        "advisor_id",
    ),
    "fx_usdcad": ("rate_date", "usd_cad"),
    "holdings": (
        "holding_id",
        "client_id",
        "ticker",
        "quantity",
        "book_value",
        "currency",
        "as_of_date",
    ),
    "prices": ("price_date", "ticker", "close_price", "currency"),
}

SCHEMAS = {
    **{
        f"raw_{name}": ", ".join(f"{column} string" for column in columns)
        for name, columns in RAW_COLUMNS.items()
    },
    "fx_payloads": "payload_id bigint, fetched_at timestamp, http_status int, body string",
    "csv_files": "file_id bigint, file_name string, exported_at timestamp, csv_text string",
    "fund_returns": "ticker string, price_date date, log_return double, start_price double, currency string",
    "check_configs": "config_file string, check_name string, severity string, description string, check_sql string",
    "dq_history": (
        "run_id string, run_ts timestamp, check_name string, severity string, description string, "
        "status string, failing_rows bigint, sample_keys string"
    ),
    "defect_manifest": "defect string, defect_key string",
    "match_reviews": "review_id bigint, client_id_a string, client_id_b string, same_person boolean",
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read file contents or feed payloads, repartitioning small scans since size on disk understates parsing cost."""
    documents = read_input(spark, data_dir, table)
    return repartition_small_scan(documents, documents.columns[0])


def stream_folder(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of ``table``. Each micro-batch reads at least one file."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
    return stream_folder(spark, f"{data_dir}/{{{table}}}.parquet", table)


def get_raw_table_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the five raw tables, keyed by warehouse table name."""
    return {f"raw.{name}": f"{data_dir}/raw_{name}.parquet" for name in RAW_COLUMNS}
