"""Built-in file ingestion and export jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.sources import deliveries, feed
from tallyward.sources.files import read_csv, write_csv
from tallyward.sources.inputs import RAW_COLUMNS, read_documents, read_input
from tallyward.sources.scratch import create_scratch_dir
from tallyward.sources.warehouse import Warehouse

FEED_REJECTS_TABLE = "raw.fx_payload_rejects"


def csv_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered client files into raw string columns and quarantine malformed records."""
    files = deliveries.filter_files_by_table(
        read_documents(spark, data_dir, "csv_files"), "clients"
    )
    Warehouse.scratch(spark).replace(
        deliveries.CLIENT_REJECTS, deliveries.rejected_records(files)
    )
    return deliveries.accepted_records(files, RAW_COLUMNS["clients"])


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivered file for unreadable text, malformed records, header changes and duplicate delivery."""
    return deliveries.audit_files(read_documents(spark, data_dir, "csv_files"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw clients to CSV and read them back. Values are preserved, except that empty strings become null."""
    return _round_trip_via_csv(spark, data_dir, "clients")


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw holdings to CSV and read them back."""
    return _round_trip_via_csv(spark, data_dir, "holdings")


def feed_flatten(
    spark: SparkSession, data_dir: str, series: str = feed.USD_CAD_SERIES
) -> DataFrame:
    """Extract the observations for ``series`` from all stored feed payloads and quarantine invalid payloads."""
    payloads = read_documents(spark, data_dir, "fx_payloads")
    Warehouse.scratch(spark).replace(
        FEED_REJECTS_TABLE, feed.get_rejected_payloads(payloads)
    )
    return feed.flatten(payloads, series)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw prices table, overwrite it with its deduplicated rows and return the result."""
    warehouse = Warehouse.scratch(spark)
    prices = read_input(spark, data_dir, "raw_prices")
    return warehouse.replace(
        "raw.prices", warehouse.replace("raw.prices", prices).distinct()
    )


def _round_trip_via_csv(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = read_input(spark, data_dir, f"raw_{table}")
    return read_csv(spark, write_csv(df, create_scratch_dir(spark, "export"), table))
