"""Parse CSV files delivered by branches, stored one file per row in a ``csv_text`` column.

Each file has its own header, which Spark's CSV reader does not support, so the text is parsed with the
regular expressions below. Parsing runs within the scan tasks and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import count_quotes, null_if_empty
from tallyward.operators.skew import lookup_join
from tallyward.sources.csv_grammar import unquoted
from tallyward.sources.files import CSV_SUFFIX
from tallyward.sources.inputs import RAW_COLUMNS

# RFC 4180. An escaped quote ("") matches as two adjacent quoted segments; possessive quantifiers keep matching linear.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_BYTE_ORDER_MARK = "\ufeff"

DELIVERED_TABLES = ("advisors", "clients", "holdings")
CLIENT_REJECTS = "raw.client_rejects"


def filter_files_by_table(files_df: DataFrame, *tables: str) -> DataFrame:
    return files_df.filter(
        F.col("file_name").isin([table + CSV_SUFFIX for table in tables])
    )


def accepted_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return records whose field count matches their header: ``file_id``, ``record_no`` and ``columns`` as strings.

    Columns are resolved by name. Missing columns and empty fields become null; other values are unchanged.
    """
    positions = F.array(
        *[F.array_position("header", column).cast("int") for column in columns]
    )
    records_df = _split_files(files_df).select(
        "file_id",
        F.size("header").alias("width"),
        positions.alias("positions"),
        _explode_records("records"),
    )
    values = [
        null_if_empty(unquoted(F.get("fields", F.col("positions")[index] - 1))).alias(
            column
        )
        for index, column in enumerate(columns)
    ]
    return (
        records_df.withColumn("fields", _split_fields(F.col("record")))
        .filter(F.size("fields") == F.col("width"))
        .select("file_id", _record_no(), *values)
    )


def rejected_records(files_df: DataFrame) -> DataFrame:
    """Return the records excluded by ``accepted_records``, with a reason. Unreadable files get a null ``record_no``."""
    records_df = _split_files(files_df).select(
        "file_id",
        F.col("header"),
        F.posexplode_outer("records").alias("position", "record"),
    )
    reason = F.when(F.col("header").isNull(), "unreadable_file").when(
        F.col("record").isNotNull()
        & (F.size(_split_fields(F.col("record"))) != F.size("header")),
        "wrong_field_count",
    )
    return records_df.select(
        "file_id", _record_no(), reason.alias("reason"), "record"
    ).dropna(subset="reason")


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its readability, record counts, schema drift and original file ID if a duplicate."""
    empty_array = F.array().cast("array<string>")
    expected_columns = F.coalesce(
        *[
            F.when(
                F.col("file_name") == name + CSV_SUFFIX, F.lit(list(RAW_COLUMNS[name]))
            )
            for name in DELIVERED_TABLES
        ],
        empty_array,
    )
    is_readable = F.col("header").isNotNull()
    valid_count = F.size(
        F.filter(
            "records", lambda record: F.size(_split_fields(record)) == F.size("header")
        )
    )

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    hashed_df = files_df.withColumn("digest", content_digest())
    audit_df = _split_files(hashed_df).select(
        "file_id",
        "file_name",
        "digest",
        is_readable.alias("readable"),
        F.when(is_readable, valid_count).cast("long").alias("good_records"),
        F.when(is_readable, F.size("records") - valid_count)
        .cast("long")
        .alias("rejected_records"),
        format_names(F.array_except(expected_columns, "header")).alias(
            "missing_columns"
        ),
        format_names(
            F.array_except(F.array_remove("header", ""), expected_columns)
        ).alias("extra_columns"),
    )
    originals_df = hashed_df.groupBy("file_name", "digest").agg(
        F.min("file_id").alias("first_id")
    )
    return lookup_join(
        audit_df, originals_df, ["file_name", "digest"], keys_from=hashed_df
    ).select(
        *audit_df.drop("digest").columns,
        F.nullif("first_id", "file_id").alias("first_sent_as"),
    )


def content_digest() -> Column:
    """Hash a file's contents so that duplicates can be detected without shuffling the full text."""
    return F.sha2("csv_text", 256)


def _split_files(files_df: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with ``header`` names and unparsed data ``records``, both null if the file is unreadable."""
    text = F.col("csv_text")
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.when(
        count_quotes(text) % 2 == 0,
        F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0),
    )
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", F.transform(_split_fields(F.get("lines", 0)), unquoted))
        .withColumn(
            "records", F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(0)))
        )
        .drop("csv_text", "lines")
    )


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def _explode_records(records_column: str) -> Column:
    return F.posexplode(records_column).alias("position", "record")


def _record_no() -> Column:
    return (F.col("position") + 1).cast("long").alias("record_no")
