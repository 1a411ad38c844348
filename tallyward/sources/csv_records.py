"""Read records from CSV files of any size, including records with multiline values.

Spark can either split a CSV file or handle quoted line breaks, but not both. This module reads files as lines, in input
splits. A first pass determines whether each split starts inside a quoted field. Only splits that contain part of a
multiline record are then shuffled, and for large files a Bloom filter limits the shuffle to roughly those records'
lines. Every other line is already a complete record.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyward.operators.sieve import BloomFilter
from tallyward.operators.sizes import is_auto_broadcastable
from tallyward.session import (
    dataframe_from_plan,
    isolated_session,
    create_local_dataframe,
)
from tallyward.sources.csv_grammar import CsvGrammar, unquoted, strip_line_ending
from tallyward.sources.scratch import materialize

_SPLIT_KEYS = ["file", "split"]
_SPLIT_SCHEMA = (
    "file string, split long, starts_open boolean, origin long, top long, bottom long"
)
_MAX_SPLIT_BYTES = 32 << 20
# A position stores the partition ID in its upper bits and the line index within the partition in this many lower bits.
_LINE_BITS = 33

_HeaderNames = list[str] | None


@dataclass(frozen=True)
class CsvRecords:
    """The header ``columns`` shared by all files, and ``rows`` holding each data ``record`` and its source ``file``."""

    columns: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str, grammar: CsvGrammar) -> CsvRecords:
    """Read the CSV records at ``path``, raising ``ValueError`` for errors found in the first pass.

    That pass detects unclosed quotes, invalid or mismatched headers, and most records with the wrong field count.
    One row per split is collected and broadcast, which is safe because the driver already holds the list of splits.
    """
    lines_df = _read_lines(spark, path)
    reference_header = (
        lines_df.filter(_has_text())
        .select("value", _parse_header_names(grammar))
        .first()
    )
    if reference_header is None:
        raise ValueError(f"{path} does not begin with a header that names every column")
    summaries = sorted(
        _summarize_splits(lines_df, grammar, reference_header.value).collect()
    )
    columns = _common_header(
        _read_headers(lines_df, grammar, summaries, reference_header.names), path
    )
    single_line_splits, multiline_splits, boundary_splits = _classify_splits(summaries)
    _validate_field_count(summaries, single_line_splits, len(columns))

    def join_splits(df: DataFrame, splits: list[tuple]) -> DataFrame:
        return df.join(
            F.broadcast(create_local_dataframe(spark, splits, _SPLIT_SCHEMA)),
            _SPLIT_KEYS,
        )

    body_df = _join_on_positions(
        lines_df,
        [summary.header for summary in summaries if summary.header is not None],
        "left_anti",
    )
    single_line_df = (
        join_splits(body_df, single_line_splits)
        if multiline_splits or boundary_splits
        else body_df
    )
    within_split_df = join_splits(body_df, multiline_splits)
    cross_split_df = join_splits(body_df, boundary_splits)
    use_bloom_filter = bool(
        multiline_splits or boundary_splits
    ) and not is_auto_broadcastable(lines_df)
    if use_bloom_filter:
        bloom_filter = BloomFilter(
            materialize(
                _quoted_span_positions(
                    join_splits(body_df, multiline_splits + boundary_splits), grammar
                )
            ),
            ["position"],
        )
        single_line_df = bloom_filter.stopped(body_df)
        candidates_df = bloom_filter.passed(body_df)
        within_split_df = join_splits(
            candidates_df, single_line_splits + multiline_splits
        )
        cross_split_df = join_splits(candidates_df, boundary_splits)

    records_df = single_line_df.select("file", "value")
    if multiline_splits or use_bloom_filter:
        records_df = records_df.unionByName(
            _merge_lines_within_splits(within_split_df, grammar).select("file", "value")
        )
    if boundary_splits:
        records_df = records_df.unionByName(
            _merge_across_splits(_merge_lines_within_splits(cross_split_df, grammar))
        )
    record = strip_line_ending(F.col("value")).alias("record")
    return CsvRecords(columns, records_df.filter(_has_text()).select("file", record))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``value`` with its ``file``, ``split`` and ``position``, which are stable across passes."""
    # By default, split size depends on the available cores, which can change if an executor is lost between passes.
    # Setting the open cost to the maximum partition size fixes the split size and gives each split its own task.
    read_session = isolated_session(spark)
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _MAX_SPLIT_BYTES,
    )
    for setting in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ):
        read_session.conf.set(setting, split_bytes)
    lines_df = read_session.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )
    return dataframe_from_plan(spark, lines_df._jdf.logicalPlan())


def _join_on_positions(
    lines_df: DataFrame, positions: list[int], how: str = "left_semi"
) -> DataFrame:
    positions_df = create_local_dataframe(
        lines_df.sparkSession, [(position,) for position in positions], "position long"
    )
    return lines_df.join(F.broadcast(positions_df), "position", how)


def _summarize_splits(
    lines_df: DataFrame, grammar: CsvGrammar, reference_header: str
) -> DataFrame:
    """Summarize quote state changes and field counts per split, plus the header position for a file's first split."""
    position, (toggles_state, stays_open) = F.col("position"), _quote_end_states(
        grammar
    )
    field_count = F.when(_has_text(), grammar.plain_width(F.col("value")))
    # This aggregation processes every line, and codegen only applies while its buffer has no arrays or strings.
    # Group by task, and carry the long file path only on each split's first line.
    task = F.shiftright(position, _LINE_BITS).alias("task")
    file = (
        F.when(position % (1 << _LINE_BITS) == 0, F.col("file"))
        .otherwise("")
        .alias("file")
    )
    partial_stats_df = (
        lines_df.withColumns(
            {"flips": toggles_state, "stays_open": stays_open, "width": field_count}
        )
        .groupBy(
            task,
            file,
            "split",
            F.when(F.col("flips"), position).otherwise(-1).alias("opening"),
        )
        .agg(
            F.max(F.when(F.col("flips") == F.col("stays_open"), position)).alias(
                "last_reset"
            ),
            F.bool_or(~F.col("stays_open")).alias("closes"),
            F.min(F.when(_has_text(), position)).alias("first"),
            F.min(F.when(F.col("value") == reference_header, position)).alias(
                "usual_header"
            ),
            F.min(position).alias("top"),
            F.max(position).alias("bottom"),
            F.min("width").alias("narrowest"),
            F.max("width").alias("widest"),
        )
    )
    summaries_df = partial_stats_df.groupBy("task", "split").agg(
        F.collect_list(F.nullif("opening", F.lit(-1))).alias("openings"),
        *[
            F.min(name).alias(name)
            for name in ("first", "usual_header", "top", "narrowest")
        ],
        *[
            F.max(name).alias(name)
            for name in ("file", "last_reset", "closes", "bottom", "widest")
        ],
    )
    return summaries_df.select(
        *_SPLIT_KEYS,
        F.col("last_reset").isNotNull().alias("resets"),
        F.size(
            F.filter(
                "openings",
                lambda opening: opening >= F.coalesce("last_reset", F.lit(0)),
            )
        ).alias("flips"),
        (F.size("openings") > 0).alias("opens"),
        *("closes", "top", "bottom", "narrowest", "widest", "usual_header"),
        F.col("first").isNotNull().alias("has_text"),
        F.when(F.col("split") == 0, F.col("first")).alias("header"),
    )


def _read_headers(
    lines_df: DataFrame,
    grammar: CsvGrammar,
    summaries: list[Row],
    reference_names: _HeaderNames,
) -> dict[str, _HeaderNames]:
    """Return each file's column names. Files are rescanned only if a header differs from the reference header."""
    mismatched_positions = [
        summary.header
        for summary in summaries
        if summary.header not in (None, summary.usual_header)
    ]
    names_by_position = (
        dict(
            _join_on_positions(lines_df, mismatched_positions)
            .select("position", _parse_header_names(grammar))
            .collect()
        )
        if mismatched_positions
        else {}
    )
    headers: dict[str, _HeaderNames] = {}
    for summary in summaries:
        if summary.has_text:
            headers.setdefault(
                summary.file,
                (
                    None
                    if summary.header is None
                    else names_by_position.get(summary.header, reference_names)
                ),
            )
    return headers


def _common_header(headers: dict[str, _HeaderNames], path: str) -> list[str]:
    columns = next(iter(headers.values()), None)
    if not columns or not all(columns):
        raise ValueError(f"{path} does not begin with a header that names every column")
    for file, names in headers.items():
        if names != columns:
            raise ValueError(f"{file} does not begin with the header {columns}")
    return columns


def _classify_splits(
    summaries: list[Row],
) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Classify splits into three lists of ``_SPLIT_SCHEMA`` rows.

    The lists hold splits with only single-line records, splits with fully contained multiline records, and splits with
    a record that crosses a split boundary. ``origin`` is the split where a record that continues into this one started.
    ``top`` and ``bottom`` are the positions of the split's first and last lines.
    """
    single_line_splits = []
    multiline_splits = []
    boundary_splits = []
    for file, splits in groupby(summaries, lambda summary: summary.file):
        in_quotes, origin = False, None
        for summary in splits:
            ends_in_quotes = (
                summary.flips + (in_quotes and not summary.resets)
            ) % 2 == 1
            row = (file, summary.split, in_quotes, origin, summary.top, summary.bottom)
            (
                boundary_splits
                if in_quotes or ends_in_quotes
                else multiline_splits if summary.opens else single_line_splits
            ).append(row)
            in_quotes, origin = ends_in_quotes, (
                origin if in_quotes and not summary.closes else summary.split
            )
        if in_quotes:
            raise ValueError(f"{file} has an unclosed quote")
    return single_line_splits, multiline_splits, boundary_splits


def _validate_field_count(
    summaries: list[Row], single_line_splits: list[tuple], expected: int
) -> None:
    """Validate field counts in ``single_line_splits`` only, since lines in other splits may be partial records."""
    split_keys = {row[: len(_SPLIT_KEYS)] for row in single_line_splits}
    for summary in summaries:
        invalid_counts = {summary.narrowest, summary.widest} - {None, expected}
        if invalid_counts and (summary.file, summary.split) in split_keys:
            raise ValueError(
                f"{summary.file} has a record of {min(invalid_counts)} fields, not {expected}"
            )


def _quoted_span_positions(lines_df: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Return the ``position`` of every line from one that may leave a quoted field open to the next that may close it.

    All other lines start and end outside quotes, so excluding them does not affect how the rest are merged.
    """
    position, (toggles_state, stays_open) = F.col("position"), _quote_end_states(
        grammar
    )
    may_open = toggles_state | (F.col("starts_open") & (position == F.col("top")))
    transitions_df = lines_df.filter(may_open | ~stays_open).select(
        *_SPLIT_KEYS, position, "bottom", may_open.alias("may_open")
    )
    span_end = F.coalesce(
        F.lead(position).over(Window.partitionBy(*_SPLIT_KEYS).orderBy(position)),
        "bottom",
    )
    spans_df = transitions_df.withColumn("end", span_end).filter("may_open")
    return spans_df.select(F.explode(F.sequence(position, "end")).alias("position"))


def _merge_lines_within_splits(lines_df: DataFrame, grammar: CsvGrammar) -> DataFrame:
    """Concatenate each record's lines within a split. The window functions and the aggregation share one shuffle.

    ``number`` is the 1-based record index within the split, or 0 for the continuation of an earlier split's record.
    ``goes_on`` is true if the record continues in the next split.
    """
    split_window, (toggles_state, stays_open) = Window.partitionBy(
        *_SPLIT_KEYS
    ).orderBy("position"), _quote_end_states(grammar)
    preceding_window, running_window = (
        split_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (-1, 0)
    )
    toggles_before_reset = F.max(
        F.when(F.col("flips") == F.col("stays_open"), F.col("flipped"))
    ).over(preceding_window)
    toggles_since_reset = F.col("flipped") - F.coalesce(
        toggles_before_reset, -F.col("starts_open").cast("int")
    )
    ends_in_quotes = F.when(F.col("open_before"), F.col("stays_open")).otherwise(
        F.col("flips")
    )
    return (
        lines_df.withColumns({"flips": toggles_state, "stays_open": stays_open})
        .withColumn("flipped", F.count_if("flips").over(preceding_window))
        .withColumn("open_before", toggles_since_reset % 2 == 1)
        .withColumn("number", F.count_if(~F.col("open_before")).over(running_window))
        .groupBy(*_SPLIT_KEYS, "origin", "number")
        .agg(
            _concat_lines_by("position").alias("value"),
            F.bool_and(ends_in_quotes).alias("goes_on"),
        )
    )


def _merge_across_splits(fragments_df: DataFrame) -> DataFrame:
    """Merge record fragments. A cross-split record is keyed by its starting split, which later splits can reference."""
    origin = F.when(F.col("number") == 0, F.col("origin")).otherwise(F.col("split"))
    record_number = F.when(F.col("goes_on"), 0).otherwise(F.col("number"))
    return (
        fragments_df.groupBy("file", origin, record_number)
        .agg(_concat_lines_by("split").alias("value"))
        .select("file", "value")
    )


def _concat_lines_by(sort_column: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_column, "value")))["value"], "\n"
    )


def _quote_end_states(grammar: CsvGrammar) -> tuple[Column, Column]:
    """Return whether a line ends inside quotes for each starting state: outside quotes, then inside quotes.

    If the two are equal, the line resets the state to closed. If the first is true, it then toggles the state. The
    state after any line is therefore the parity of the toggle count since the last reset.
    """
    return grammar.ends_in_quotes(F.col("value"), False), grammar.ends_in_quotes(
        F.col("value"), True
    )


def _parse_header_names(grammar: CsvGrammar) -> Column:
    return F.transform(
        grammar.fields(strip_line_ending(F.col("value"))), unquoted
    ).alias("names")


def _has_text() -> Column:
    return ~F.col("value").isin("", "\r")
