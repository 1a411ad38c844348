"""Load check configs from YAML or a table and validate them before they run."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.text import is_blank
from tallyward.quality.rules import RowCount, Rule, Sql, rule_from_config

CRITICAL = "critical"
WARNING = "warning"
SEVERITIES = (CRITICAL, WARNING)

STANDARD_CHECKS_FILE = Path(__file__).with_name("standard_checks.yml")


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    description: str
    rule: Rule

    def __post_init__(self) -> None:
        if not all(
            isinstance(text, str) and text for text in (self.name, self.description)
        ):
            raise ValueError(f"check {self.name!r} needs a name and a description")
        # A failure with an unknown severity would count as neither critical nor warning and could never fail a run.
        if self.severity not in SEVERITIES:
            raise ValueError(
                f"check {self.name!r} has severity {self.severity!r}, not one of {SEVERITIES}"
            )

    def to_config(self) -> dict[str, Any]:
        metadata = {
            "name": self.name,
            "severity": self.severity,
            "description": self.description,
        }
        return {**metadata, "rule": self.rule.to_config()}


def require_unique_names(checks: Sequence[Check]) -> None:
    duplicates = sorted(
        name
        for name, count in Counter(check.name for check in checks).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(f"check names are repeated: {', '.join(duplicates)}")


def parse_checks(yaml_text: str) -> list[Check]:
    """Parse a YAML list of checks, each with ``name``, ``severity``, ``description`` and either ``rule`` or ``query``."""
    entries = yaml.safe_load(yaml_text)
    if not isinstance(entries, list) or not all(
        isinstance(entry, Mapping) for entry in entries
    ):
        raise ValueError("a check list must be a YAML list of mappings")
    checks = [_check_from_config(entry) for entry in entries]
    require_unique_names(checks)
    return checks


def standard_checks(
    *names: str, client_rows: tuple[int, int] | None = None
) -> list[Check]:
    """Load the named standard checks (all by default). ``client_rows`` overrides the client row count bounds."""
    checks_by_name = {
        check.name: check
        for check in parse_checks(STANDARD_CHECKS_FILE.read_text(encoding="utf-8"))
    }
    if client_rows is not None:
        count_check = checks_by_name["client_row_count_plausible"]
        checks_by_name[count_check.name] = replace(
            count_check, rule=RowCount(count_check.rule.table, *client_rows)
        )
    return [checks_by_name[name] for name in names or checks_by_name]


def find_config_errors(configs_df: DataFrame) -> DataFrame:
    """Return validation errors in stored check configs, one row per file, check name and error type."""
    entry_count = F.count("*")
    error_counts = {
        "missing_name": F.count_if(is_blank("check_name")),
        "missing_description": F.count_if(is_blank("description")),
        "missing_query": F.count_if(is_blank("check_sql")),
        "bad_severity": entry_count - F.count_if(F.col("severity").isin(*SEVERITIES)),
        "duplicate_name": F.when(entry_count > 1, F.count_if(~is_blank("check_name"))),
    }
    counts_df = configs_df.groupBy("config_file", "check_name").agg(
        *[expr.alias(name) for name, expr in error_counts.items()]
    )
    errors_df = counts_df.unpivot(
        ["config_file", "check_name"], list(error_counts), "problem", "entries"
    )
    return errors_df.filter(F.col("entries") > 0)


def load_stored_checks(configs_df: DataFrame) -> list[tuple[str, Check]]:
    """Return ``(config_file, check)`` pairs from valid stored configs. Any validation error rejects the whole file."""
    valid_df = configs_df.join(
        find_config_errors(configs_df), "config_file", "left_anti"
    )
    return [
        (
            row.config_file,
            Check(row.check_name, row.severity, row.description, Sql(row.check_sql)),
        )
        for row in sorted(valid_df.collect())
    ]


def _check_from_config(config: Mapping[str, Any]) -> Check:
    if bool(config.get("rule")) == bool(config.get("query")):
        raise ValueError(f"check {config.get('name')!r} needs either a rule or a query")
    rule = (
        Sql(config["query"])
        if config.get("query")
        else rule_from_config(config["rule"])
    )
    return Check(
        config.get("name"), config.get("severity"), config.get("description"), rule
    )
