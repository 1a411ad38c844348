"""Rule types for data quality checks. Each rule returns one ``failing_key`` row per failure."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import date
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyward.functions.text import matches
from tallyward.operators.skew import lookup_join
from tallyward.sources.sql import plan_read_only_query
from tallyward.sources.warehouse import TableProvider


class Rule(ABC):
    kind: ClassVar[str]

    @abstractmethod
    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame: ...

    def to_config(self) -> dict[str, Any]:
        """Serialize the rule to the mapping used in check configs."""
        field_values = {field.name: getattr(self, field.name) for field in fields(self)}
        serialized = {
            name: value.to_config() if isinstance(value, Rule) else value
            for name, value in field_values.items()
        }
        return {
            "kind": self.kind,
            **{name: value for name, value in serialized.items() if value is not None},
        }


def _select_failing_keys(df: DataFrame, key: Column | str) -> DataFrame:
    return df.select(
        (F.col(key) if isinstance(key, str) else key)
        .cast("string")
        .alias("failing_key")
    )


def _is_out_of_range(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Flag values outside the optional, inclusive bounds. NaN is always flagged; null never is."""
    below_min = value < min_value if min_value is not None else F.lit(False)
    above_max = value > max_value if max_value is not None else F.lit(False)
    return below_min | above_max | F.isnan(value)


@dataclass(frozen=True)
class RowRule(Rule):
    """A rule that evaluates each row independently. All row-level rules on a table share a single scan."""

    table: str
    key: str

    @abstractmethod
    def fails(self, today: date) -> Column: ...

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        return _select_failing_keys(
            tables.read(self.table).filter(self.fails(today)), self.key
        )


@dataclass(frozen=True)
class NotNull(RowRule):
    kind = "not_null"
    column: str

    def fails(self, today: date) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Condition(RowRule):
    """Flags rows for which a SQL expression is true."""

    kind = "condition"
    fails_when: str

    def fails(self, today: date) -> Column:
        return F.expr(self.fails_when)


@dataclass(frozen=True)
class NotInFuture(RowRule):
    kind = "not_in_future"
    column: str

    def fails(self, today: date) -> Column:
        return F.col(self.column) > F.lit(today)


@dataclass(frozen=True)
class InRange(RowRule):
    kind = "in_range"
    column: str
    min: float | None = None
    max: float | None = None

    def fails(self, today: date) -> Column:
        return _is_out_of_range(F.col(self.column), self.min, self.max)


@dataclass(frozen=True)
class Matches(RowRule):
    """Flags non-null values that do not fully match a regular expression."""

    kind = "matches"
    column: str
    pattern: str

    def fails(self, today: date) -> Column:
        return F.col(self.column).isNotNull() & ~matches(self.column, self.pattern)


@dataclass(frozen=True)
class OneOf(RowRule):
    """Flags non-null values that are not among the accepted ``values``."""

    kind = "one_of"
    column: str
    values: Sequence[Any]

    def fails(self, today: date) -> Column:
        return ~F.col(self.column).isin(list(self.values))


@dataclass(frozen=True)
class Unique(Rule):
    """Reports one failure per duplicate key. Null is treated as a key value."""

    kind = "unique"
    table: str
    key: str

    def repeated(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).count().filter(F.col("count") > 1).select(self.key)

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        return _select_failing_keys(self.repeated(tables.read(self.table)), self.key)


@dataclass(frozen=True)
class References(Rule):
    """Flags rows whose foreign key ``column`` is null or has no match in the ``parent`` table."""

    kind = "references"
    table: str
    key: str
    column: str
    parent: str
    parent_column: str | None = None

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        child_df = tables.read(self.table).select(
            F.col(self.key).alias("key"), F.col(self.column).alias("link")
        )
        parent_keys_df = (
            tables.read(self.parent)
            .select(F.col(self.parent_column or self.column).alias("link"))
            .distinct()
        )
        return _select_failing_keys(
            lookup_join(child_df, parent_keys_df, ["link"], "left_anti"), "key"
        )


@dataclass(frozen=True)
class FreshRate(Rule):
    """Flags rows whose date has a stale forward-filled rate in the ``rates`` table.

    By default, age is measured from the last published date in the series, which only detects a stopped feed. With
    ``within_gaps``, it is measured from the last published rate as of each date, which also detects past outages.
    """

    kind = "fresh_rate"
    table: str
    key: str
    column: str
    rates: str
    max_age_days: int
    within_gaps: bool = False

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        rate_dates_df = (
            tables.read(self.rates).select("rate_date", "is_carried_forward").distinct()
        )
        frame_end = Window.currentRow if self.within_gaps else Window.unboundedFollowing
        date_window = Window.orderBy("rate_date").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        last_published = F.max(
            F.when(~F.col("is_carried_forward"), F.col("rate_date"))
        ).over(date_window)
        rate_ages_df = rate_dates_df.select(
            F.col("rate_date").alias("day"),
            F.datediff("rate_date", last_published).alias("age"),
        )
        stale_dates_df = rate_ages_df.filter(F.col("age") > self.max_age_days).select(
            "day"
        )
        records_df = tables.read(self.table).select(
            F.col(self.key).alias("key"), F.col(self.column).alias("day")
        )
        return _select_failing_keys(
            lookup_join(records_df, stale_dates_df, ["day"], "left_semi"), "key"
        )


@dataclass(frozen=True)
class RowCount(Rule):
    """Reports one failure, with the key ``row_count``, if the table's row count is out of bounds."""

    kind = "row_count"
    table: str
    min: int | None = None
    max: int | None = None

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        count_df = tables.read(self.table).groupBy().count()
        return _select_failing_keys(
            count_df.filter(_is_out_of_range(F.col("count"), self.min, self.max)),
            F.lit("row_count"),
        )


@dataclass(frozen=True)
class FailureBudget(Rule):
    """Reports one failure if the wrapped rule exceeds ``max`` failures. Used to detect a known issue getting worse."""

    kind = "failure_budget"
    rule: Rule
    max: int

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        count_df = self.rule.failing_keys(tables, today).groupBy().count()
        return _select_failing_keys(
            count_df.filter(F.col("count") > self.max), F.lit("failure_budget")
        )


@dataclass(frozen=True)
class Sql(Rule):
    """Runs a read-only Spark SQL query that returns a ``failing_key`` column. SQL commands are rejected."""

    kind = "sql"
    query: str

    def failing_keys(self, tables: TableProvider, today: date) -> DataFrame:
        return _select_failing_keys(
            plan_read_only_query(tables.sql_session(), self.query), "failing_key"
        )


RULE_KINDS: dict[str, type[Rule]] = {
    rule_cls.kind: rule_cls
    for rule_cls in (
        NotNull,
        Condition,
        NotInFuture,
        InRange,
        Matches,
        OneOf,
        Unique,
        References,
        FreshRate,
        RowCount,
        FailureBudget,
        Sql,
    )
}


def rule_from_config(config: Mapping[str, Any]) -> Rule:
    """Build a rule from a mapping of its ``kind`` and settings. Raises ValueError if either is invalid."""
    if not isinstance(config, Mapping) or config.get("kind") not in RULE_KINDS:
        raise ValueError(
            f"a rule needs a kind among {sorted(RULE_KINDS)}, got {config!r}"
        )
    settings = {name: value for name, value in config.items() if name != "kind"}
    if "rule" in settings:
        settings["rule"] = rule_from_config(settings["rule"])
    try:
        return RULE_KINDS[config["kind"]](**settings)
    except TypeError as error:
        raise ValueError(
            f"bad settings for a {config['kind']} rule: {error}"
        ) from error
