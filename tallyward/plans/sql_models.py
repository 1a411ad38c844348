"""User-defined SQL models: a folder of SQL files, one per table, under ``staging``, ``core`` and ``marts``."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyward.plans.models import MODEL_NAMES
from tallyward.sources.filesystem import list_names, read_text
from tallyward.sources.sql import (
    COMMENT_OR_STRING_PATTERN,
    find_qualified_names,
    plan_read_only_query,
)
from tallyward.sources.warehouse import (
    Warehouse,
    plain_name,
    require_unique_unqualified_names,
    split_table_name,
    get_view_names,
)

log = logging.getLogger(__name__)

MODEL_LAYERS = ("staging", "core", "marts")
EXAMPLE_MODELS = str(Path(__file__).with_name("example_models"))

_CREATE_HEADER = re.compile(
    r"\A(?:\s|--[^\n]*\n)*create\s+(?:or\s+replace\s+)?table\s+([\w.]+)\s+as\b",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class SqlModel:
    name: str
    query: str

    def mentions(self, other: SqlModel) -> bool:
        table = re.escape(split_table_name(other.name)[1])
        return bool(
            re.search(
                rf"\b{table}\b",
                re.sub(COMMENT_OR_STRING_PATTERN, " ", self.query),
                re.IGNORECASE,
            )
        )


def load_sql_models(spark: SparkSession, folder: str) -> list[SqlModel]:
    """Load the models in ``folder`` in build order: by layer, then topologically sorted within each layer.

    Each file contains one query, and the file name determines the table name. The query may start with
    ``CREATE OR REPLACE TABLE layer.name AS``, which must name the same table.
    """
    sorted_models = []
    for layer in MODEL_LAYERS:
        files = [
            name
            for name in list_names(spark, f"{folder}/{layer}")
            if name.endswith(".sql")
        ]
        models = [
            _parse_model(
                f"{layer}.{file.removesuffix('.sql')}",
                read_text(spark, f"{folder}/{layer}/{file}"),
            )
            for file in files
        ]
        deps = {
            model: [
                other for other in models if other != model and model.mentions(other)
            ]
            for model in models
        }
        sorted_models.extend(TopologicalSorter(deps).static_order())
    if not sorted_models:
        raise FileNotFoundError(f"no SQL models under {folder}")
    return sorted_models


def run_sql_models(warehouse: Warehouse, folder: str) -> list[str]:
    """Build each model, overwriting its table, and return the model names.

    Raises on the first failing model and leaves its existing table intact. A model whose name collides with a table
    in another layer is rejected before anything is written.
    """
    models = load_sql_models(warehouse.spark, folder)
    names = [model.name for model in models]
    require_unique_unqualified_names([*MODEL_NAMES, *warehouse.names(), *names])
    session = warehouse.sql_session()
    for model in models:
        warehouse.replace(model.name, _plan_model(session, model))
        warehouse.expose(session, model.name)
        log.info("built %s", model.name)
    return names


def _plan_model(session: SparkSession, model: SqlModel) -> DataFrame:
    """Plan a model with its own views dropped to reject self-references, which would break idempotency."""
    self_reference_error = ValueError(
        f"{model.name} reads the table that it would replace"
    )
    if model.name.lower() in dict(find_qualified_names(model.query)):
        raise self_reference_error
    for view in get_view_names(model.name):
        session.catalog.dropTempView(view.strip("`"))
    try:
        return plan_read_only_query(session, model.query)
    except AnalysisException as error:
        missing_relation = (error.getMessageParameters() or {}).get("relationName", "")
        if missing_relation.strip("`").lower() == plain_name(model.name).lower():
            raise self_reference_error from error
        raise


def _parse_model(name: str, text: str) -> SqlModel:
    split_table_name(name)
    header = _CREATE_HEADER.match(text)
    if header is None:
        return SqlModel(name, text)
    if header[1].lower() != name.lower():
        raise ValueError(f"the file of {name} creates {header[1]}")
    return SqlModel(name, text[header.end() :])
