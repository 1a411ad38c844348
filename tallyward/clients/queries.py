"""Predefined duplicate client reports that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.clients import duplicates
from tallyward.plans.models import LazyModels


def duplicate_client_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicated client ID, list the conflicting columns and those whose values deduplication loses."""
    return duplicates.record_conflicts(LazyModels(spark, data_dir).clean_clients)


def client_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ID pairs that likely belong to the same person, using case-insensitive fuzzy name matching."""
    return duplicates.near_duplicates(LazyModels(spark, data_dir).dim_client)


def client_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that belong to the same person by transitively matching shared attributes."""
    return duplicates.identity_clusters(LazyModels(spark, data_dir).dim_client)
