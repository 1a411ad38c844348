"""The seven warehouse models, materialized by ``build`` or computed on demand by ``LazyModels``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyward.plans import core, staging
from tallyward.session import run_in_parallel, isolated_session
from tallyward.sources.inputs import get_raw_table_paths, read_input
from tallyward.sources.warehouse import (
    TableProvider,
    Warehouse,
    plain_name,
    get_view_names,
)

log = logging.getLogger(__name__)

STG_CLIENTS = "staging.stg_clients"
STG_FX = "staging.stg_fx"
STG_HOLDINGS = "staging.stg_holdings"
STG_PRICES = "staging.stg_prices"
DIM_ADVISOR = "core.dim_advisor"
DIM_CLIENT = "core.dim_client"
FCT_HOLDING = "core.fct_holding"


@dataclass(frozen=True)
class Model:
    name: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]

    def plan(self, tables: TableProvider) -> DataFrame:
        return self.define(*map(tables.read, self.inputs))


STAGING = (
    Model(STG_CLIENTS, staging.stg_clients, ("raw.clients",)),
    Model(STG_FX, staging.stg_fx, ("raw.fx_usdcad",)),
    Model(STG_HOLDINGS, staging.stg_holdings, ("raw.holdings",)),
    Model(STG_PRICES, staging.stg_prices, ("raw.prices",)),
)
DIMENSIONS = (
    Model(DIM_ADVISOR, core.dim_advisor, ("raw.advisors",)),
    Model(DIM_CLIENT, core.dim_client, (STG_CLIENTS,)),
)
FACT = Model(
    FCT_HOLDING, core.fct_holding, (STG_HOLDINGS, STG_FX, STG_PRICES, DIM_CLIENT)
)
MODEL_NAMES = [model.name for model in (*STAGING, *DIMENSIONS, FACT)]


def build_staging(warehouse: Warehouse) -> None:
    store_models(warehouse, STAGING)


def build_core(warehouse: Warehouse, partition_fact: bool = False) -> None:
    """Build the dimensions, then the fact table.

    ``partition_fact`` partitions the fact table by statement date. This costs a shuffle, but enables partition
    pruning and lets restatements overwrite individual partitions.
    """
    store_models(warehouse, DIMENSIONS)
    with warehouse.tasks_sized_for(FACT.inputs):
        warehouse.replace(
            FACT.name, FACT.plan(warehouse), "as_of_date" if partition_fact else None
        )
    log.info("built %s", FACT.name)


def build(warehouse: Warehouse, partition_fact: bool = False) -> Warehouse:
    """Build all models from the raw layer, replacing their existing tables."""
    build_staging(warehouse)
    build_core(warehouse, partition_fact)
    return warehouse


def store_models(warehouse: Warehouse, models: Sequence[Model]) -> None:
    """Materialize ``models`` in parallel. They must not depend on each other."""

    def store_model(model: Model) -> None:
        warehouse.replace(model.name, model.plan(warehouse))
        log.info("built %s", model.name)

    with warehouse.tasks_sized_for(name for model in models for name in model.inputs):
        run_in_parallel(warehouse.spark, store_model, models)


class LazyModels:
    """Exposes the models as lazy DataFrames over a directory of input tables, without storing them.

    This is cheaper for reports that read a model once, since Spark prunes the columns they do not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def input(self, table: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, table)

    def read(self, name: str) -> DataFrame:
        if name in MODEL_NAMES:
            return getattr(self, plain_name(name))
        if name in get_raw_table_paths(self.data_dir):
            return self.input(plain_name(name))
        raise ValueError(f"{name} is neither a raw table nor a model")

    def sql_session(self) -> SparkSession:
        models = LazyModels(isolated_session(self.spark), self.data_dir)
        for name in [*get_raw_table_paths(self.data_dir), *MODEL_NAMES]:
            for view in get_view_names(name):
                models.read(name).createOrReplaceTempView(view)
        return models.spark

    @cached_property
    def stg_clients(self) -> DataFrame:
        return staging.stg_clients(self.input("raw_clients"))

    @cached_property
    def stg_fx(self) -> DataFrame:
        return staging.stg_fx(self.input("raw_fx_usdcad"))

    @cached_property
    def stg_holdings(self) -> DataFrame:
        return staging.stg_holdings(self.input("raw_holdings"))

    @cached_property
    def stg_prices(self) -> DataFrame:
        return staging.stg_prices(self.input("raw_prices"))

    @cached_property
    def clean_clients(self) -> DataFrame:
        return staging.clean_clients(self.input("raw_clients"))

    @cached_property
    def dim_advisor(self) -> DataFrame:
        return core.dim_advisor(self.input("raw_advisors"))

    @cached_property
    def dim_client(self) -> DataFrame:
        return core.deduplicate_clients(self.clean_clients)

    @cached_property
    def valued_holdings(self) -> DataFrame:
        return core.valued_holdings(self.stg_holdings, self.stg_fx, self.stg_prices)

    @cached_property
    def fct_holding(self) -> DataFrame:
        return FACT.plan(self)


class UnrankedModels(LazyModels):
    """Lazy models for the standard checks. No standard check reads ``dedupe_rank``, so its sort is skipped."""

    @cached_property
    def stg_clients(self) -> DataFrame:
        return self.clean_clients
