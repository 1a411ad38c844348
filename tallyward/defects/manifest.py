"""Summarize defect manifests and reconcile them with check failures."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.defects.catalogue import CHECK_FOR_DEFECT
from tallyward.operators.reshape import union_all
from tallyward.quality.checks import standard_checks
from tallyward.quality.runner import find_failures
from tallyward.session import create_local_dataframe
from tallyward.sources.scratch import materialize
from tallyward.sources.warehouse import TableProvider

MANIFEST_FILE = "defect_manifest"


def summarize_manifest(manifest: DataFrame) -> DataFrame:
    """Count entries and distinct keys per defect, adding the manifest-wide totals to every row."""
    defect_counts = materialize(
        manifest.groupBy("defect").agg(
            F.count("*").alias("entries"),
            F.count_distinct("defect_key").alias("distinct_keys"),
        )
    )
    return defect_counts.withColumns(
        {
            "total_entries": defect_counts.agg(F.sum("entries")).scalar(),
            "defect_kinds": defect_counts.groupBy().count().scalar(),
        }
    )


def detect_defect_keys(tables: TableProvider, today: date) -> DataFrame:
    """Return the keys that fail the standard checks, using the manifest columns ``defect`` and ``defect_key``."""
    defect_by_check = F.create_map(
        *[
            F.lit(name)
            for defect, check in CHECK_FOR_DEFECT.items()
            for name in (check, defect)
        ]
    )
    failures = find_failures(tables, standard_checks(*CHECK_FOR_DEFECT.values()), today)
    return failures.select(
        defect_by_check[F.col("check_name")].alias("defect"),
        F.col("failing_key").alias("defect_key"),
    )


def compare_keys(
    key_sets: Mapping[str, DataFrame], conditions: Mapping[str, Column]
) -> DataFrame:
    """For each defect that has a check, count the distinct keys that satisfy each of ``conditions``.

    Conditions can reference one boolean membership column per named key set. The sets are unioned
    and grouped rather than joined, so keys are deduplicated before the single shuffle.
    """
    tagged_keys = union_all(
        keys.select("defect", "defect_key", F.lit(name).alias("key_set"))
        for name, keys in key_sets.items()
    )
    counts = (
        tagged_keys.filter(
            F.col("defect").isin(*CHECK_FOR_DEFECT) & F.col("defect_key").isNotNull()
        )
        .groupBy("defect", "defect_key")
        .agg(*[F.bool_or(F.col("key_set") == name).alias(name) for name in key_sets])
        .groupBy("defect")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    defect_checks = create_local_dataframe(
        tagged_keys.sparkSession,
        list(CHECK_FOR_DEFECT.items()),
        "defect string, check_name string",
    )
    return defect_checks.join(counts, "defect", "left").fillna(0)


def reconcile(manifest: DataFrame, detected_keys: DataFrame) -> DataFrame:
    """Compare the manifest with the detected keys, counting caught, missed and unexpected keys per defect."""
    in_manifest = F.col("listed")
    is_detected = F.col("found")
    return compare_keys(
        {"listed": manifest, "found": detected_keys},
        {
            "caught": in_manifest & is_detected,
            "missed": in_manifest & ~is_detected,
            "unexpected": ~in_manifest & is_detected,
        },
    )
