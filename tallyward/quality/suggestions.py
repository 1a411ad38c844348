"""Suggest data quality checks from table profiles and check history.

A suggestion is a rule that nearly all rows already satisfy; the remaining rows are the ones it would flag. Each table
is profiled with one pass for sketches and another for frequent string values. Every candidate is then evaluated against
the data before it is suggested. Candidates based on few rows or runs are included and flagged as ``thin_evidence``.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tallyward.functions.values import approx_most_frequent, finite_or_null
from tallyward.operators.reshape import union_all
from tallyward.plans.models import (
    DIM_ADVISOR,
    DIM_CLIENT,
    FCT_HOLDING,
    STG_FX,
    STG_PRICES,
)
from tallyward.quality.checks import WARNING, Check
from tallyward.quality.rules import (
    FailureBudget,
    InRange,
    Matches,
    NotNull,
    OneOf,
    RowCount,
    Rule,
    Unique,
)
from tallyward.quality.runner import FAIL, find_failures
from tallyward.session import run_in_parallel, create_local_dataframe
from tallyward.sources.warehouse import TableProvider, split_table_name

# The tables to profile, each mapped to the key column that identifies a failing row.
TABLE_KEYS = {
    DIM_ADVISOR: "advisor_id",
    DIM_CLIENT: "client_id",
    FCT_HOLDING: "holding_id",
    STG_FX: "rate_date",
    STG_PRICES: "ticker",
}

TOLERANCE = 0.02
# A value or shape at or below this share of a column may itself be a data error.
MIN_FREQUENT_SHARE = TOLERANCE / 10
# Suggestions with fewer observations than this are flagged as thin_evidence.
MIN_SUPPORT = 20
ROW_COUNT_MARGIN = 0.25
BUDGET_MARGIN = 1.5

# A value's shape is its format mask: each run of one of these character classes collapses to a single symbol.
_SHAPE_CLASSES = {"A": r"\p{Lu}+", "a": r"\p{Ll}+", "9": r"[0-9]+"}
# Upper bound on the number of frequent values, plus one slot for null.
_MAX_FREQUENT_ITEMS = round(1 / MIN_FREQUENT_SHARE) + 1
_SKETCH_ITEMS = 10 * _MAX_FREQUENT_ITEMS

_SCHEMA = (
    "check_name string, kind string, table_name string, column_name string, description string, "
    "failing_rows bigint, observations bigint, thin_evidence boolean, config string"
)


@dataclass(frozen=True)
class _CandidateCheck:
    """A candidate check and the number of rows, values or runs it was inferred from."""

    check: Check
    observations: int


@dataclass(frozen=True)
class _Profile:
    """A table's row count and per-column statistics."""

    rows: int
    columns: dict[str, dict[str, Any]]


def suggest_checks(
    tables: TableProvider,
    history_df: DataFrame,
    existing_checks: Sequence[Check],
    today: date,
    table_keys: Mapping[str, str] = TABLE_KEYS,
) -> DataFrame:
    """Return one row per suggested check, with its current ``failing_rows`` and a ``config`` entry for a check list."""
    profiles = dict(
        zip(
            table_keys,
            run_in_parallel(
                tables.spark,
                lambda table: _profile_table(tables.read(table)),
                table_keys,
            ),
        )
    )
    existing_targets = [_rule_target(check.rule) for check in existing_checks]
    candidates = [
        *(
            candidate
            for table, profile in profiles.items()
            for candidate in _suggest_from_profile(
                table, table_keys[table], tables.read(table).schema.fields, profile
            )
            if _rule_target(candidate.check.rule) not in existing_targets
            or isinstance(candidate.check.rule, RowCount)
        ),
        *_suggest_from_history(history_df, existing_checks),
    ]
    if not candidates:
        return create_local_dataframe(tables.spark, [], _SCHEMA)

    checks = [candidate.check for candidate in candidates]
    failure_counts = dict(
        find_failures(tables, checks, today).groupBy("check_name").count().collect()
    )
    rows = []
    for check, candidate in zip(checks, candidates):
        kind, table, column = _rule_target(check.rule)
        count = failure_counts.get(check.name, 0)
        if kind == FailureBudget.kind or count <= TOLERANCE * profiles[table].rows:
            evidence = (
                check.description,
                count,
                candidate.observations,
                candidate.observations < MIN_SUPPORT,
            )
            rows.append(
                (
                    check.name,
                    kind,
                    table,
                    column,
                    *evidence,
                    json.dumps(check.to_config()),
                )
            )
    return create_local_dataframe(tables.spark, rows, _SCHEMA)


def _rule_target(rule: Rule) -> tuple[str, str | None, str | None]:
    """Return a rule's kind, target table and target column."""
    base_rule = rule.rule if isinstance(rule, FailureBudget) else rule
    column = (
        base_rule.key
        if isinstance(base_rule, Unique)
        else getattr(base_rule, "column", None)
    )
    return rule.kind, getattr(base_rule, "table", None), column


def _profile_table(df: DataFrame) -> _Profile:
    """Compute column sketches and frequent strings. The profile's size depends only on the number of columns."""
    sketches = []
    for field in df.schema:
        value = F.col(field.name)
        metrics = [F.count(value).alias("present")]
        if isinstance(field.dataType, NumericType):
            tail_quantiles = F.percentile_approx(
                finite_or_null(value.cast("double")),
                [TOLERANCE / 4, 1 - TOLERANCE / 4],
                1_000,
            )
            metrics.append(tail_quantiles.alias("tails"))
        elif isinstance(field.dataType, StringType):
            metrics.append(
                F.hll_sketch_estimate(F.hll_sketch_agg(value)).alias("distinct")
            )
        sketches.append(F.struct(*metrics).alias(field.name))
    row_count, stats_row = df.agg(F.count("*"), F.struct(*sketches)).first()
    column_stats = stats_row.asDict(recursive=True)
    string_stats = {
        name: {**stats, "values": [], "shapes": []}
        for name, stats in column_stats.items()
        if "distinct" in stats
    }
    if string_stats:
        frequent_items = _count_frequent_items(df, string_stats).collect()
        for entry in sorted(
            frequent_items, key=lambda entry: (-entry["count"], entry["item"])
        ):
            string_stats[entry["column"]][entry["kind"]].append(entry)
    # Shapes with equal counts are rare in a large table. When they occur, use a sketch to break the tie.
    tied_columns = [
        name for name, stats in string_stats.items() if _has_ties(stats["shapes"])
    ]
    if tied_columns:
        ranked_shapes = df.agg(
            *[
                approx_most_frequent(
                    _value_shape(F.col(name)), _MAX_FREQUENT_ITEMS, _SKETCH_ITEMS
                )
                for name in tied_columns
            ]
        ).first()
        for name, shapes in zip(tied_columns, ranked_shapes):
            string_stats[name]["shapes"] = shapes
    return _Profile(row_count, {**column_stats, **string_stats})


def _has_ties(entries: Sequence[Row]) -> bool:
    return len({entry["count"] for entry in entries}) < len(entries)


def _count_frequent_items(
    df: DataFrame, column_stats: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return each frequent ``item`` per string ``column``, with its ``kind`` (values or shapes) and exact ``count``.

    Computing a shape costs far more than counting, so values are pre-aggregated first. High-cardinality columns do not
    benefit from pre-aggregation and cannot be covered by a list of allowed values, so only their shapes are counted.
    """
    column_index = F.col("number")
    value = F.col("value")
    count = F.col("count")
    low_cardinality_dfs, count_dfs = [], []
    for index, (name, stats) in enumerate(column_stats.items()):
        values_df = df.select(
            F.lit(index).alias("number"), F.col(name).alias("value")
        ).filter(value.isNotNull())
        if stats["distinct"] > stats["present"] / 2 + _MAX_FREQUENT_ITEMS:
            count_dfs.append(values_df.withColumn("count", F.lit(1).cast("long")))
        else:
            low_cardinality_dfs.append(values_df)
    if low_cardinality_dfs:
        count_dfs.append(
            union_all(low_cardinality_dfs).groupBy(column_index, value).count()
        )

    is_frequent = (
        count
        > F.lit(
            [MIN_FREQUENT_SHARE * stats["present"] for stats in column_stats.values()]
        )[column_index]
    )
    items_df = union_all(count_dfs).select(
        column_index,
        count,
        F.when(is_frequent, value).alias("values"),
        _value_shape(value).alias("shapes"),
    )
    unpivoted_df = items_df.unpivot(
        ["number", "count"], ["values", "shapes"], "kind", "item"
    )
    totals_df = unpivoted_df.groupBy(column_index, "kind", "item").agg(
        F.sum(F.when(F.isnotnull("item"), count)).alias("count")
    )
    return totals_df.filter(is_frequent).select(
        F.lit(list(column_stats))[column_index].alias("column"), "kind", "item", count
    )


def _value_shape(value: Column) -> Column:
    for symbol, pattern in _SHAPE_CLASSES.items():
        value = F.regexp_replace(value, pattern, symbol)
    return value


def _suggest_from_profile(
    table: str, key: str, fields: Sequence[StructField], profile: _Profile
) -> Iterator[_CandidateCheck]:
    prefix = split_table_name(table)[1]
    row_count = profile.rows
    row_count_rule = RowCount(
        table,
        math.floor(row_count * (1 - ROW_COUNT_MARGIN)),
        math.ceil(row_count * (1 + ROW_COUNT_MARGIN)),
    )
    yield _CandidateCheck(
        Check(
            f"{prefix}_row_count",
            WARNING,
            f"The table has {row_count} rows now.",
            row_count_rule,
        ),
        row_count,
    )
    for field in fields:
        stats = profile.columns[field.name]
        for rule, description in _infer_column_rules(
            table, key, field.name, stats, row_count
        ):
            yield _CandidateCheck(
                Check(f"{prefix}_{field.name}_{rule.kind}", WARNING, description, rule),
                stats["present"],
            )


def _infer_column_rules(
    table: str, key: str, column: str, stats: Mapping[str, Any], row_count: int
) -> Iterator[tuple[Rule, str]]:
    non_null_count = stats["present"]
    if not non_null_count:
        return
    if non_null_count >= (1 - TOLERANCE) * row_count:
        yield NotNull(
            table, key, column
        ), f"{non_null_count} of {row_count} rows have a value."
    if stats.get("tails"):
        low, high = stats["tails"]
        yield InRange(
            table, key, column, *_widen_bounds(low, high)
        ), f"Nearly all values lie from {low:.6g} to {high:.6g}."
    if "distinct" not in stats:
        return
    if stats["distinct"] >= (1 - 3 * TOLERANCE) * non_null_count:
        yield Unique(
            table, column
        ), f"About {min(stats['distinct'], non_null_count)} of {non_null_count} values are distinct."
    # The share of values seen only once estimates the probability that the next value is new (Good-Turing).
    if values := _get_covering_items(
        [entry for entry in stats["values"] if entry["count"] > 1], non_null_count
    ):
        yield OneOf(
            table, key, column, sorted(values)
        ), f"{len(values)} values make up nearly the whole column."
    elif shapes := _get_covering_items(stats["shapes"], non_null_count):
        pattern = "|".join(map(_shape_to_regex, shapes))
        yield Matches(
            table, key, column, pattern
        ), f"Nearly all values are shaped like {' or '.join(shapes)}."


def _shape_to_regex(shape: str) -> str:
    return "".join(_SHAPE_CLASSES.get(symbol, re.escape(symbol)) for symbol in shape)


def _get_covering_items(entries: Sequence[Row], non_null_count: int) -> list[str]:
    """Return the items too frequent to be errors if they cover nearly all non-null values, otherwise an empty list."""
    frequent_items = [
        entry
        for entry in entries
        if entry["item"] and entry["count"] > MIN_FREQUENT_SHARE * non_null_count
    ]
    covered_count = sum(entry["count"] for entry in frequent_items)
    return (
        [entry["item"] for entry in frequent_items]
        if covered_count >= (1 - TOLERANCE) * non_null_count
        else []
    )


def _widen_bounds(low: float, high: float) -> tuple[float, float]:
    """Widen the bounds to allow for normal drift. A positive lower bound stays positive."""
    margin = (high - low) / 2 or abs(high) / 10
    lower_bound = max(low - margin, low / 2) if low > 0 else low - margin
    return float(f"{lower_bound:.3g}"), float(f"{high + margin:.3g}")


def _suggest_from_history(
    history_df: DataFrame, existing_checks: Sequence[Check]
) -> Iterator[_CandidateCheck]:
    """Suggest failure budgets for checks that have failed, so that regressions stand out from recurring failures."""
    checks_by_name = {
        check.name: check
        for check in existing_checks
        if not isinstance(check.rule, RowCount)
    }
    failed_runs_df = history_df.filter(
        (F.col("status") == FAIL) & F.col("check_name").isin(list(checks_by_name))
    )
    runs_by_check = failed_runs_df.dropna(subset="failing_rows").groupBy("check_name")
    for name, run_count, p90_failures in sorted(
        runs_by_check.agg(
            F.count("*"), F.percentile_approx("failing_rows", 0.9)
        ).collect()
    ):
        description = f"Nine in ten of its {run_count} failing runs had at most {p90_failures} failures."
        budget = FailureBudget(
            checks_by_name[name].rule, math.ceil(p90_failures * BUDGET_MARGIN)
        )
        yield _CandidateCheck(
            Check(f"{name}_budget", WARNING, description, budget), run_count
        )
