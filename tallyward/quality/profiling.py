"""Profile raw string columns: column statistics and parse failures.

Rows are pre-aggregated by value before any metrics are computed, so even a heavily skewed value is
shuffled only once per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.parsing import parse_date, parse_integer, parse_number
from tallyward.functions.text import is_blank, trimmed
from tallyward.functions.values import total
from tallyward.operators.reshape import union_all
from tallyward.plans.staging import COLUMN_PARSERS, ColumnParser
from tallyward.session import create_local_dataframe

# Raw columns that staging parses into a non-string type.
TYPED_COLUMNS = {
    table: {
        column: parser
        for column, parser in parsers.items()
        if parser in (parse_date, parse_integer, parse_number)
    }
    for table, parsers in COLUMN_PARSERS.items()
}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null, blank, padded and exact distinct counts, and the maximum length, per string column."""
    value_exprs = {
        table: {column: F.col(column) for column in df.columns}
        for table, df in tables.items()
    }
    value = F.col("value")
    is_blank_value = trimmed("value") == ""

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("count")))

    counts_df = _value_counts(tables, value_exprs)
    return counts_df.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(is_blank_value).alias("blank_count"),
        count_rows_where(~is_blank_value & (trimmed("value") != value)).alias(
            "padded_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def profile_parse_failures(
    tables: Mapping[str, DataFrame],
    parsers: Mapping[str, Mapping[str, ColumnParser]] = TYPED_COLUMNS,
) -> DataFrame:
    """Return the non-blank count, parse failure count and most frequent unparseable value per typed column."""

    def get_unparseable_value(column: str, parser: ColumnParser) -> Column:
        """Return null for a missing value, an empty string if it parses, and the raw value otherwise."""
        return F.when(parser(column).isNotNull(), "").when(
            ~is_blank(column), F.col(column)
        )

    value_exprs = {
        table: {
            column: get_unparseable_value(column, parser)
            for column, parser in parsers[table].items()
        }
        for table in parsers
    }
    failure_count = F.when(F.col("value") != "", F.col("count"))
    counts_df = _value_counts(tables, value_exprs)
    return counts_df.groupBy("table_name", "column_name").agg(
        total(F.when(F.col("value").isNotNull(), F.col("count"))).alias("present"),
        total(failure_count).alias("lost"),
        F.min_by(
            "value", F.when(failure_count > 0, F.struct(-failure_count, "value"))
        ).alias("commonest_lost"),
        F.coalesce(F.max(failure_count), F.lit(0)).alias("commonest_count"),
    )


def _value_counts(
    tables: Mapping[str, DataFrame], value_exprs: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count rows by table, column and value, adding a zero-count row per column so that empty tables are reported.

    Each column is scanned by separate tasks and identified by an integer ID until after aggregation. A task therefore
    holds only one column of one input split, without repeating the table and column names on every row.
    """
    table_columns = [
        (table, column) for table, columns in value_exprs.items() for column in columns
    ]
    unpivoted_df = union_all(
        tables[table].select(
            F.lit(column_id).alias("number"), value_exprs[table][column].alias("value")
        )
        for column_id, (table, column) in enumerate(table_columns)
    )
    table_name, column_name = (
        F.lit(list(names))[F.col("number")] for names in zip(*table_columns)
    )
    counts_by_id_df = unpivoted_df.groupBy("number", "value").count()
    counts_df = counts_by_id_df.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        "value",
        "count",
    )
    zero_rows = [(table, column, None, 0) for table, column in table_columns]
    return counts_df.unionByName(
        create_local_dataframe(
            counts_df.sparkSession, zero_rows, counts_df.schema.toNullable()
        )
    )
