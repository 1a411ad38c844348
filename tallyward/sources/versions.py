"""Versioning for atomic replacement of Parquet tables.

Table versions alternate between the ``even`` and ``odd`` directories. A version is committed by writing a marker
file after all its data has been written, so a failed write leaves the current version intact.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyward.sources.filesystem import exists, read_text, write_text

_VERSION_DIRS = ("even", "odd")
_MARKER_FILE = "_version.json"


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one version of a table.

    If ``key`` is set, the directory holds batches of upserts and reads return the latest row per key.
    """

    table_folder: str
    number: int
    schema: StructType
    partition_by: str | None = None
    key: str | None = None

    @property
    def path(self) -> str:
        return f"{self.table_folder}/{_VERSION_DIRS[self.number % 2]}"

    def mark(self, spark: SparkSession) -> None:
        metadata = {
            "number": self.number,
            "partition_by": self.partition_by,
            "key": self.key,
        }
        write_text(
            spark,
            f"{self.path}/{_MARKER_FILE}",
            json.dumps({**metadata, "schema": self.schema.jsonValue()}),
        )


def get_current_version(spark: SparkSession, table_folder: str) -> TableVersion | None:
    """Return the latest committed version, or None if there is none."""
    versions = []
    for marker_path in (
        f"{table_folder}/{version_dir}/{_MARKER_FILE}" for version_dir in _VERSION_DIRS
    ):
        if exists(spark, marker_path):
            metadata = json.loads(read_text(spark, marker_path))
            versions.append(
                TableVersion(
                    table_folder,
                    schema=StructType.fromJson(metadata.pop("schema")),
                    **metadata,
                )
            )
    return max(versions, key=lambda version: version.number, default=None)
