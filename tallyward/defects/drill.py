"""Export CRM data with injected defects, and test the data quality checks against a corrupted copy."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyward.defects.catalogue import (
    CLIENT_DEFECTS,
    MISSING_CLIENT_ID,
    holding_defects,
)
from tallyward.defects.injection import inject_defects
from tallyward.defects.manifest import MANIFEST_FILE, compare_keys, detect_defect_keys
from tallyward.operators.sampling import DEFAULT_SEED
from tallyward.plans.models import build
from tallyward.session import run_in_parallel
from tallyward.sources.files import write_csv, write_json
from tallyward.sources.filesystem import has_data, list_names, qualify_path
from tallyward.sources.warehouse import TableProvider, Warehouse

log = logging.getLogger(__name__)

MANIFEST = "dq.defect_manifest"
DRILL_RESULTS = "dq.drill_results"


@dataclass(frozen=True)
class CorruptedCrm:
    clients: DataFrame
    holdings: DataFrame
    manifest: DataFrame


def corrupt_crm(
    source: TableProvider,
    missing_client_id: str = MISSING_CLIENT_ID,
    seed: int = DEFAULT_SEED,
) -> CorruptedCrm:
    """Inject the standard defects into the raw clients and holdings. The source is not modified."""
    targets = [
        (source.read("raw.clients"), "client_id", CLIENT_DEFECTS),
        (source.read("raw.holdings"), "holding_id", holding_defects(missing_client_id)),
    ]
    (clients, client_manifest), (holdings, holding_manifest) = run_in_parallel(
        source.spark, lambda target: inject_defects(*target, seed), targets
    )
    return CorruptedCrm(
        clients, holdings, client_manifest.unionByName(holding_manifest)
    )


def export_corrupted_crm(
    source: TableProvider,
    output_dir: str,
    missing_client_id: str = MISSING_CLIENT_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write advisors, corrupted clients and corrupted holdings as CSV, and return the written manifest.

    ``output_dir`` must be empty or contain a previous corrupted export, so real files are never overwritten.
    """
    if (
        existing_files := list_names(source.spark, output_dir)
    ) and f"{MANIFEST_FILE}.json" not in existing_files:
        raise FileExistsError(
            f"{output_dir} holds something other than a corrupted export"
        )
    crm = corrupt_crm(source, missing_client_id, seed)
    manifest = write_json(crm.manifest, output_dir, MANIFEST_FILE)
    tables = {
        "advisors": source.read("raw.advisors"),
        "clients": crm.clients,
        "holdings": crm.holdings,
    }

    def export_table(name: str) -> None:
        observation = Observation()
        path = write_csv(
            tables[name].observe(observation, F.count("*").alias("rows")),
            output_dir,
            name,
        )
        log.info("wrote %s: %d rows", path, observation.get["rows"])

    run_in_parallel(source.spark, export_table, tables)
    log.info(
        "planted %d defects of %d kinds",
        *manifest.agg(F.count("*"), F.count_distinct("defect")).first(),
    )
    return manifest


def run_drill(
    source: Warehouse,
    drill_root: str,
    today: date,
    missing_client_id: str = MISSING_CLIENT_ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a corrupted copy of an already built warehouse under ``drill_root``, and report what the checks detect.

    Failures that were not injected count as preexisting if the source warehouse also has them, else as unexpected.
    The results and the manifest are written to the copy. The source is not modified, and ``drill_root``
    must be empty or contain a previous drill warehouse.
    """
    external_tables = {
        name: source.path(name)
        for name in ("raw.advisors", "raw.fx_usdcad", "raw.prices")
    }
    drill_warehouse = Warehouse(source.spark, drill_root, external=external_tables)
    is_source_root = qualify_path(source.spark, drill_warehouse.root) == qualify_path(
        source.spark, source.root
    )
    if is_source_root or (
        has_data(source.spark, drill_warehouse.root)
        and not drill_warehouse.exists(MANIFEST)
    ):
        raise FileExistsError(f"a drill needs a folder of its own, not {drill_root}")
    crm = corrupt_crm(source, missing_client_id, seed)
    drill_warehouse.replace(MANIFEST, crm.manifest)
    corrupted_tables = {"raw.clients": crm.clients, "raw.holdings": crm.holdings}
    run_in_parallel(
        source.spark,
        lambda name: drill_warehouse.replace(name, corrupted_tables[name]),
        corrupted_tables,
    )
    build(drill_warehouse)

    is_injected = F.col("planted")
    failed_before = F.col("before")
    failed_after = F.col("after")
    results = compare_keys(
        {
            "planted": drill_warehouse.read(MANIFEST),
            "before": detect_defect_keys(source, today),
            "after": detect_defect_keys(drill_warehouse, today),
        },
        {
            "injected": is_injected,
            "caught": is_injected & failed_after,
            "missed": is_injected & ~failed_after,
            "preexisting": ~is_injected & failed_after & failed_before,
            "unexpected": ~is_injected & failed_after & ~failed_before,
        },
    )
    return drill_warehouse.replace(DRILL_RESULTS, results)
