"""Ranking and order-dependent operators that avoid sorting a large group in a single task.

Normal-sized groups use a plain window. Hot groups and ungrouped tables are range-partitioned instead, then
numbered using offsets computed from per-partition row counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyward.functions.values import format_prefixed_id
from tallyward.operators.sizes import hot_group_rows, task_count
from tallyward.operators.skew import transform_by_group_size, join_summary, lookup_join
from tallyward.sources.scratch import materialize

Order = Sequence[Column | str]


def top_row_per_key(
    df: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
    order_by: Order,
    *extra_aggs: Column,
) -> DataFrame:
    """Select ``value_cols`` from the first row of each group, sorted by ``order_by`` with nulls last.

    This is an aggregation, so hot groups are partially aggregated before the shuffle and streaming input is
    supported. A value column that ``order_by`` references by name is shuffled only once. ``extra_aggs`` are
    computed in the same pass.
    """
    order_names = {key for key in order_by if isinstance(key, str)}
    order_cols = [
        key if isinstance(key, str) else key.alias(f"_{index}")
        for index, key in enumerate(order_by)
    ]
    sort_key = [part for key in order_cols for part in (F.isnull(key), key)]
    top_row = F.min(
        F.struct(
            *sort_key, *[column for column in value_cols if column not in order_names]
        )
    ).alias("_best")
    grouped = df.groupBy(*by).agg(top_row, *extra_aggs)
    return grouped.select(
        *by,
        *[f"_best.{column}" for column in value_cols],
        *grouped.columns[len(by) + 1 :],
    )


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole table if ``by`` is empty."""

    def number_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn(
            output_col, F.row_number().over(_window(by, order_by)).cast("long")
        )

    def number_with_range_partitions(large_groups: DataFrame) -> DataFrame:
        return _number_by_range(large_groups, order_by, output_col, by)

    return transform_by_group_size(
        df, by, number_with_window, number_with_range_partitions
    )


def with_write_order_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers to the output of a single Parquet write, in write order.

    A scan packs files into tasks by size, so the order is derived from file numbers and row indexes within files.
    Any input other than a plain scan is materialized first, in partition order. Only one row per file is sorted.
    """
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        df = materialize(df)
    metadata = df.metadataColumn("_metadata")
    indexed = df.select(
        F.struct("*").alias("row"),
        metadata.file_name.alias("file"),
        metadata.row_index.alias("index"),
    )
    # Sort numerically: in lexicographic order, part 100000 would come before part 20000.
    file_numbers = [
        F.regexp_extract("file", pattern, 1).try_cast("long")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.")
    ]
    file_window = Window.orderBy(*file_numbers, "file")
    counts = indexed.groupBy("file").count()
    offsets = materialize(
        counts.select(
            "file",
            (F.sum("count").over(file_window) - F.col("count") + 1).alias("start"),
        )
    )
    data_cols = [
        F.col("row")[column].alias(column)
        for column in df.columns
        if column.lower() != output_col.lower()
    ]
    return lookup_join(indexed, offsets, ["file"]).select(
        *data_cols, (F.col("start") + F.col("index")).alias(output_col)
    )


def assign_ids(
    df: DataFrame, order_by: Order, id_col: str, prefix: str, width: int
) -> DataFrame:
    """Add consecutive ids such as ``H000001`` as the first column."""
    numbered = with_row_number(df, order_by, id_col)
    return numbered.select(
        format_prefixed_id(F.col(id_col), prefix, width).alias(id_col), *df.columns
    )


def with_lookback_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    reach: int,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows, such as lags and moving medians."""

    def apply_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumns(build_columns(_window(by, order_by)))

    def apply_in_blocks(large_groups: DataFrame) -> DataFrame:
        block_size = max(hot_group_rows(df.sparkSession), reach)
        row_block = _block_index(F.col("_row"), block_size)
        overlap_block = _block_index(F.col("_row") + reach, block_size)
        # Replicate each block's trailing rows into the next block, so its first rows have their full lookback.
        return (
            _number_by_range(large_groups, order_by, "_row", by)
            .withColumn("_block", F.explode(F.sequence(row_block, overlap_block)))
            .withColumns(build_columns(_window([*by, "_block"], ["_row"])))
            .filter(F.col("_block") == row_block)
            .drop("_row", "_block")
        )

    return transform_by_group_size(df, by, apply_with_window, apply_in_blocks)


def forward_fill(
    df: DataFrame,
    value: Column,
    order_by: Order,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the last non-null ``value`` at or before each row, with no lookback limit."""

    def last_non_null(
        column: Column, window: WindowSpec, frame_end: int = Window.currentRow
    ) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def fill_with_window(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn(
            output_col, last_non_null(value, _window(by, order_by))
        )

    def fill_in_blocks(large_groups: DataFrame) -> DataFrame:
        block = _block_index(F.col("_row"), hot_group_rows(df.sparkSession))
        blocks = _number_by_range(large_groups, order_by, "_row", by).withColumns(
            {"_group": _group_key(by), "_block": block}
        )
        carryover_values = (
            blocks.groupBy("_group", "_block")
            .agg(
                F.max_by(value, F.when(value.isNotNull(), F.col("_row"))).alias(
                    "_inherited"
                )
            )
            .withColumn(
                "_inherited",
                last_non_null(F.col("_inherited"), _window(["_group"], ["_block"]), -1),
            )
        )
        last_in_block = last_non_null(value, _window(["_group", "_block"], ["_row"]))
        return (
            blocks.join(carryover_values, ["_group", "_block"])
            .withColumn(output_col, F.coalesce(last_in_block, "_inherited"))
            .drop("_row", "_group", "_block", "_inherited")
        )

    return transform_by_group_size(df, by, fill_with_window, fill_in_blocks)


def _number_by_range(
    df: DataFrame, order_by: Order, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Number the rows of a few large groups with a single range-partitioning shuffle.

    Range boundaries are sampled and can differ between evaluations, so the sorted rows are
    materialized before they are counted.
    """
    sorted_df = materialize(
        # Using the source partition id as a tiebreaker lets a large group of identical rows span several ranges.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(task_count(df), *by, *order_by, "_source")
        .sortWithinPartitions(*by, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_position"),
        )
    ).withColumn("_group", _group_key(by))
    rows_before = F.sum("_rows").over(_window(["_group"], ["_range"])) - F.col("_rows")
    offsets = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"), F.min("_position").alias("_first"))
        .select("_group", "_range", (rows_before - F.col("_first") + 1).alias("_shift"))
    )
    # An ungrouped table has one offset per range, so the broadcast size is bounded by the task count.
    join_keys = ["_group", "_range"]
    joined = (
        join_summary(sorted_df, offsets, join_keys)
        if by
        else sorted_df.join(F.broadcast(offsets), join_keys)
    )
    return joined.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def _window(by: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(*order_by)


def _group_key(by: Sequence[str]) -> Column:
    """Combine the grouping columns into one null-safe join key. Nulls compare equal inside a struct."""
    return F.struct(*by) if by else F.lit(0)


def _block_index(row_number: Column, block_size: int) -> Column:
    return F.floor(row_number / block_size)
