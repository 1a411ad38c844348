"""The nightly load pipeline, from source file ingestion to the data quality gate."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tallyward.plans.landing import (
    RATE_FILE,
    Delimiters,
    get_delimiter,
    land_folder,
    refresh_rate_file,
)
from tallyward.plans.models import build_core, build_staging
from tallyward.plans.sql_models import run_sql_models
from tallyward.quality.checks import Check, standard_checks
from tallyward.quality.runner import QualityReport, run_checks
from tallyward.sources.warehouse import Warehouse


def run_nightly_load(
    source_dir: str,
    warehouse: Warehouse,
    run_ts: datetime | None = None,
    *,
    sep: Delimiters = ",",
    payloads: DataFrame | None = None,
    checks: Sequence[Check] | None = None,
    models_dir: str | None = None,
    partition_fact: bool = False,
    after_stage: Callable[[str], None] = lambda stage: None,
) -> QualityReport:
    """Refresh FX rates, land the source files, build the models, run quality checks and record the results.

    Each stage reads the previous stage's output and fully overwrites its own tables, so an interrupted load
    can safely be rerun. A stage failure raises and aborts the load. Bad data fails quality checks instead of
    raising, so gate on the report's ``exit_code``.

    ``payloads`` holds stored responses from the rate feed; if omitted, the rate file is used as delivered.
    ``models_dir`` holds additional SQL models. ``after_stage`` is called with each completed stage's name.
    """
    checks = standard_checks() if checks is None else checks
    if payloads is not None:
        refresh_rate_file(payloads, source_dir, sep=get_delimiter(RATE_FILE, sep))
        after_stage("rates")
    land_folder(warehouse, source_dir, sep)
    after_stage("raw")
    build_staging(warehouse)
    after_stage("staging")
    build_core(warehouse, partition_fact)
    after_stage("core")
    if models_dir is not None:
        run_sql_models(warehouse, models_dir)
        after_stage("models")
    return run_checks(warehouse, checks, run_ts)
