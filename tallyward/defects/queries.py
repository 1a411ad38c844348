"""Predefined defect injection and reconciliation jobs that run on a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.defects import catalogue, drill, manifest
from tallyward.defects.injection import Defect, inject_defects
from tallyward.plans.models import LazyModels, UnrankedModels, build
from tallyward.sources.files import write_json
from tallyward.sources.inputs import DEFAULT_TODAY, read_input
from tallyward.sources.scratch import create_scratch_dir
from tallyward.sources.warehouse import Warehouse

# The client ID that testers expect on orphaned holdings. Pass a different ID if a real client uses this one.
ORPHAN_CLIENT_ID = "C99999"


def export_seeded_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CRM as CSV with all eight standard defects injected, and return the written manifest."""
    return drill.export_corrupted_crm(
        LazyModels(spark, data_dir),
        create_scratch_dir(spark, "export"),
        ORPHAN_CLIENT_ID,
    )


def defect_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse with and without injected defects, and count what the checks detect and miss."""
    source = build(Warehouse.scratch(spark, data_dir))
    return drill.run_drill(
        source, create_scratch_dir(spark, "drill"), DEFAULT_TODAY, ORPHAN_CLIENT_ID
    )


def defect_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of keys sampled for the standard defects."""
    return drill.corrupt_crm(LazyModels(spark, data_dir)).manifest


def manifest_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tester-provided manifest as JSON and read it back."""
    manifest_df = read_input(spark, data_dir, "defect_manifest")
    return write_json(
        manifest_df, create_scratch_dir(spark, "export"), manifest.MANIFEST_FILE
    )


def manifest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the tester-provided manifest through JSON, and count its entries and defect types."""
    return manifest.summarize_manifest(manifest_json_sink(spark, data_dir))


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the tester-provided manifest with check failures, counting caught, missed and unexpected keys."""
    models = UnrankedModels(spark, data_dir)
    return manifest.reconcile(
        models.input("defect_manifest"),
        manifest.detect_defect_keys(models, DEFAULT_TODAY),
    )


def inject_client_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with all five client defects injected."""
    return _read_clients_with_defects(spark, data_dir, catalogue.CLIENT_DEFECTS)


def inject_holding_defects(
    spark: SparkSession, data_dir: str, missing_client_id: str = ORPHAN_CLIENT_ID
) -> DataFrame:
    """Return the raw holdings with all three holding defects injected."""
    return _read_holdings_with_defects(
        spark, data_dir, catalogue.holding_defects(missing_client_id)
    )


def inject_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with sampled emails set to null."""
    return _read_clients_with_defects(spark, data_dir, [catalogue.EMAIL_NULL])


def inject_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with sampled last names uppercased and padded with spaces."""
    return _read_clients_with_defects(spark, data_dir, [catalogue.NAME_FORMATTING])


def inject_invalid_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with sampled postal codes replaced by invalid values."""
    return _read_clients_with_defects(spark, data_dir, [catalogue.POSTAL_INVALID])


def inject_future_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with sampled birth dates set to a future date."""
    return _read_clients_with_defects(spark, data_dir, [catalogue.BIRTH_DATE_IN_FUTURE])


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw clients with duplicate records added for sampled IDs."""
    return _read_clients_with_defects(spark, data_dir, [catalogue.DUPLICATE_CLIENT])


def inject_value_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw holdings with the currency swapped on sampled rows."""
    return _read_holdings_with_defects(spark, data_dir, [catalogue.CURRENCY_SWAP])


def inject_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw holdings with sampled rows reassigned to a nonexistent client."""
    return _read_holdings_with_defects(
        spark, data_dir, [catalogue.orphan_client_defect()]
    )


def inject_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw holdings with sampled quantities negated."""
    return _read_holdings_with_defects(spark, data_dir, [catalogue.NEGATIVE_QUANTITY])


def _read_clients_with_defects(
    spark: SparkSession, data_dir: str, defects: Sequence[Defect]
) -> DataFrame:
    return _apply_defects(
        read_input(spark, data_dir, "raw_clients"), "client_id", defects
    )


def _read_holdings_with_defects(
    spark: SparkSession, data_dir: str, defects: Sequence[Defect]
) -> DataFrame:
    return _apply_defects(
        read_input(spark, data_dir, "raw_holdings"), "holding_id", defects
    )


def _apply_defects(df: DataFrame, key: str, defects: Sequence[Defect]) -> DataFrame:
    corrupted_df, manifest_df = inject_defects(df, key, defects)
    Warehouse.scratch(df.sparkSession).replace(drill.MANIFEST, manifest_df)
    return corrupted_df
