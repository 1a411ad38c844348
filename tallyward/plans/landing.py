"""Ingestion of source files into the raw layer as unmodified strings."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyward.functions.parsing import parse_number
from tallyward.functions.text import null_if_empty
from tallyward.functions.values import nulls_last
from tallyward.session import JOB_ERRORS, error_message, run_in_parallel
from tallyward.sources import feed
from tallyward.sources.files import list_csv_names, csv_path, read_csv, write_csv
from tallyward.sources.filesystem import has_data
from tallyward.sources.versions import TableVersion
from tallyward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RATE_FILE = "fx_usdcad"

Delimiters = str | Mapping[str, str]


class LandingError(Exception):
    """Raised when a file cannot be landed. ``landed`` holds the row counts of the tables published before it."""

    def __init__(self, file: str, reason: str, landed: dict[str, int]) -> None:
        super().__init__(f"{file} was not landed: {reason}")
        self.file = file
        self.reason = reason
        self.landed = landed


def land_folder(
    warehouse: Warehouse, source_dir: str, sep: Delimiters = ","
) -> dict[str, int]:
    """Load each CSV file in ``source_dir`` into the raw table of the same name and return row counts by table.

    All columns stay strings. Schema inference would either fail on a bad value or hide it from the quality checks.

    ``sep`` is a single delimiter for all files, or a mapping of file name to delimiter that defaults to a comma.
    Files are read in parallel but published in name order. The first malformed file raises ``LandingError``,
    leaving its table and those of all later files unchanged.
    """
    files = list_csv_names(warehouse.spark, source_dir)
    if not files:
        raise FileNotFoundError(f"no CSV files in {source_dir}")
    tables = {name: "raw." + re.sub(r"\W", "_", name) for name in files}
    if len(set(tables.values())) < len(files):
        raise ValueError(f"some of {files} would land in the same table")

    def try_read(name: str) -> DataFrame | Exception:
        try:
            return read_csv(
                warehouse.spark,
                csv_path(source_dir, name),
                sep=get_delimiter(name, sep),
            )
        except JOB_ERRORS as error:
            return error

    def try_stage(name: str) -> TableVersion | Exception:
        read_result = read_results[name]
        try:
            return (
                read_result
                if isinstance(read_result, Exception)
                else warehouse.stage(tables[name], read_result, quick=True)
            )
        except JOB_ERRORS as error:
            return error

    def count_rows(published: dict[str, DataFrame]) -> dict[str, int]:
        row_counts = dict(
            zip(
                published,
                run_in_parallel(
                    warehouse.spark, lambda df: df.count(), published.values()
                ),
            )
        )
        for table, row_count in row_counts.items():
            log.info("landed %s: %d rows", table, row_count)
        return row_counts

    # Most errors surface when a file is opened. Files after a failed one cannot be published, so skip staging them.
    read_results = dict(zip(files, run_in_parallel(warehouse.spark, try_read, files)))
    stop_index = next(
        (
            i
            for i, name in enumerate(files, 1)
            if isinstance(read_results[name], Exception)
        ),
        len(files),
    )
    published: dict[str, DataFrame] = {}
    for (name, table), result in zip(
        tables.items(), run_in_parallel(warehouse.spark, try_stage, files[:stop_index])
    ):
        if isinstance(result, Exception):
            raise LandingError(
                csv_path(source_dir, name), error_message(result), count_rows(published)
            ) from result
        published[table] = warehouse.publish(table, result)
    return count_rows(published)


def get_delimiter(file_name: str, sep: Delimiters) -> str:
    return sep if isinstance(sep, str) else sep.get(file_name, ",")


@dataclass(frozen=True)
class RateFile:
    """Summary of the rate file after a refresh. ``payload_id`` is None if cached rates were used."""

    path: str
    payload_id: int | None
    row_count: int
    first_date: str | None
    last_date: str | None

    @property
    def from_cache(self) -> bool:
        return self.payload_id is None


def to_rate_file_rows(rates: DataFrame) -> DataFrame:
    """Select the rate file columns, leaving the date unparsed and parsing the rate as a number."""
    return rates.select(
        null_if_empty("rate_date").alias("rate_date"),
        parse_number("usd_cad").alias("usd_cad"),
    )


def sort_by_date(rates: DataFrame) -> DataFrame:
    """Sort by date, then rate. The sort is range-partitioned, so order also holds across output part files."""
    return rates.orderBy(*nulls_last(["rate_date", "usd_cad"]))


def refresh_rate_file(
    payloads: DataFrame,
    output_dir: str,
    cached_rates: DataFrame | None = None,
    sep: str = ",",
) -> RateFile:
    """Overwrite the rate file in ``output_dir`` with the latest usable feed payload.

    If no payload is usable, fall back to stale rates so the load can continue: write the file from the
    ``cached_rates`` snapshot if provided, or leave the existing file unchanged.
    """
    spark = payloads.sparkSession
    payload_id = feed.get_latest_usable_payload_id(payloads)
    path = csv_path(output_dir, RATE_FILE)
    metric_exprs = (
        F.count("*").alias("row_count"),
        F.min("rate_date").alias("first"),
        F.max("rate_date").alias("last"),
    )
    if payload_id is not None or cached_rates is not None:
        payload = payloads.filter(F.col("payload_id") == payload_id)
        rates = (
            to_rate_file_rows(cached_rates)
            if payload_id is None
            else feed.flatten(payload).select("rate_date", "usd_cad")
        )
        observation = Observation()
        write_csv(
            sort_by_date(rates).observe(observation, *metric_exprs),
            output_dir,
            RATE_FILE,
            sep=sep,
        )
        metrics = observation.get
    elif has_data(spark, path):
        metrics = read_csv(spark, path, sep=sep).agg(*metric_exprs).first()
    else:
        raise FileNotFoundError(
            f"the feed has no usable answer and there is no cached {path}"
        )

    result = RateFile(
        path, payload_id, metrics["row_count"], metrics["first"], metrics["last"]
    )
    log.log(logging.WARNING if result.from_cache else logging.INFO, "rates: %s", result)
    return result
