"""Daily time series operators: summaries, date spines, forward filling and compounding.

Large series are aggregated to one row per day before a window function is applied. Window partition size is
therefore bounded by the date range, regardless of how many input rows a series has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.values import finite_or_null
from tallyward.operators.skew import transform_by_group_size, lookup_join

# Number of days to extend a series past its last observation.
HORIZON_DAYS = 7


def summarize_series(
    observations: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, distinct date count, first date and last date of each series."""
    return observations.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(date_col).alias("day_count"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )


def explode_date_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per day from ``start`` to ``end`` inclusive. Empty ranges produce no rows."""
    day_diff = F.datediff(end, start)
    offsets = F.when(day_diff >= 0, F.sequence(F.lit(0), day_diff))
    exploded = df.withColumn("_offset", F.explode(offsets))
    return exploded.withColumn(output_col, F.date_add(start, F.col("_offset"))).drop(
        "_offset"
    )


def join_calendar(
    df: DataFrame, calendar: DataFrame, date_col: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a table with at most one row per date, to avoid shuffling ``df``.

    Four-digit years span fewer than four million days, so the broadcast size is bounded at any data volume.
    """
    return df.join(F.broadcast(calendar), date_col, how)


def date_spine(
    observations: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Return one row per series and day, from its first observation through ``horizon`` days after its last."""
    date_ranges = summarize_series(observations, date_col, group_cols)
    return explode_date_range(
        date_ranges, F.col("first_date"), F.date_add("last_date", horizon), date_col
    ).select(*group_cols, date_col)


def reindex_daily(
    observations: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Left join ``observations`` onto their date spine. Missing days have null values and ``is_gap`` set to true."""
    joined = date_spine(observations, date_col, group_cols, horizon).join(
        observations.withColumn("is_gap", F.lit(False)), [*group_cols, date_col], "left"
    )
    return joined.withColumn("is_gap", F.col("is_gap").isNull())


def fill_daily(
    observations: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forward fill each observation until the next one, and the last one for ``horizon`` days.

    ``observations`` must have one row per series and day. ``source_date`` and ``is_carried_forward`` record
    where each output row's values came from. Rows are exploded, so no date spine join is needed.
    """
    day_before_next = F.date_sub(
        F.lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col)), 1
    )
    date_ranges = observations.withColumns(
        {
            "source_date": F.col(date_col),
            "_last": F.coalesce(day_before_next, F.date_add(date_col, horizon)),
        }
    )
    filled = explode_date_range(
        date_ranges, F.col("source_date"), F.col("_last"), date_col
    ).drop("_last")
    return filled.withColumn(
        "is_carried_forward", F.col(date_col) > F.col("source_date")
    )


def with_cumulative_growth(
    df: DataFrame,
    log_return_col: str,
    date_col: str,
    group_cols: Sequence[str],
    output_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add each series' cumulative growth factor through the end of the row's date.

    Non-finite returns are treated as zero. The group and date columns must not be null.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy(date_col)
    finite_return = F.coalesce(finite_or_null(log_return_col), F.lit(0.0))

    def compound_by_row(small_groups: DataFrame) -> DataFrame:
        return small_groups.withColumn(
            output_col, F.exp(F.sum(finite_return).over(cumulative_window))
        )

    def compound_by_day(large_groups: DataFrame) -> DataFrame:
        daily_returns = large_groups.groupBy(*group_cols, date_col).agg(
            F.sum(finite_return).alias(log_return_col)
        )
        return lookup_join(
            large_groups,
            compound_by_row(daily_returns).drop(log_return_col),
            [*group_cols, date_col],
            "inner",
        )

    return transform_by_group_size(
        df, group_cols, compound_by_row, compound_by_day, keys_from=keys_from
    )
