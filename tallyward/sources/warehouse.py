"""Warehouse storage for Parquet tables named ``layer.table`` under a single root directory."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager, suppress
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.values import total
from tallyward.operators.reshape import union_all
from tallyward.operators.sizes import bounded_tasks, task_bytes
from tallyward.session import JOB_ERRORS, isolated_session
from tallyward.sources.filesystem import has_data, list_names
from tallyward.sources.inputs import get_raw_table_paths
from tallyward.sources.scratch import get_parquet_codec, create_scratch_dir
from tallyward.sources.versions import TableVersion, get_current_version

LAYERS = ("raw", "staging", "core", "marts", "dq", "ml")
BATCH_ID = "batch_id"
BATCHES_PER_SNAPSHOT = 20

_TABLE_NAME_RE = re.compile(rf"({'|'.join(LAYERS)})\.([^\W_]\w*)")
_LATEST_ROWS_SQL = (
    f"SELECT * EXCEPT ({BATCH_ID}, _age) FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY `{{key}}` ORDER BY {BATCH_ID} DESC) AS _age FROM {{batches}}"
    ") WHERE _age = 1"
)
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}


class TableProvider(Protocol):
    """Interface for reading tables by ``layer.table`` name, whether or not they are materialized."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...

    def sql_session(self) -> SparkSession: ...


def split_table_name(name: str) -> tuple[str, str]:
    """Split a name like ``core.dim_client`` into layer and table, rejecting invalid names to prevent path traversal."""
    match = _TABLE_NAME_RE.fullmatch(name)
    if not match:
        raise ValueError(
            f"{name!r} is not of the form layer.table with a layer in {LAYERS}"
        )
    return match[1], match[2]


def plain_name(name: str) -> str:
    """Return the unqualified table name used in SQL, such as ``raw_clients``, ``stg_fx`` or ``dim_client``."""
    layer, table = split_table_name(name)
    return f"raw_{table}" if layer == "raw" else table


def require_unique_unqualified_names(names: Iterable[str]) -> None:
    """Raise if two tables share an unqualified name, since one would shadow the other in SQL checks."""
    seen_names: dict[str, str] = {}
    for name in names:
        existing_name = seen_names.setdefault(plain_name(name).lower(), name)
        if existing_name != name:
            raise ValueError(
                f"{name} and {existing_name} would both go by the name {plain_name(name)}"
            )


def get_view_names(name: str) -> list[str]:
    """Return the qualified and unqualified temporary view names that expose a table to user SQL."""
    return [f"`{name}`", f"`{plain_name(name)}`"]


class Warehouse:
    """Read and write warehouse tables. All state lives in the file system, so any process can open a warehouse.

    Table replacement is atomic: readers see the previous version until the new one is committed, and a failed
    write leaves the table unchanged. Concurrent writes to the same table are not supported.

    ``external`` maps table names to read-only Parquet paths outside the warehouse, which are read in place.
    If ``catalog`` is true, tables are also registered in the session catalog on write, for other SQL clients.
    Only one warehouse per catalog can enable this.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        external: Mapping[str, str] | None = None,
        catalog: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._external = dict(external or {})
        self._catalog = catalog

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> Warehouse:
        """Create a temporary warehouse, deleted on application exit, with ``data_dir`` as its raw layer."""
        return cls(
            spark,
            create_scratch_dir(spark, "warehouse"),
            external=get_raw_table_paths(data_dir) if data_dir else None,
        )

    def path(self, name: str) -> str:
        """Return the path to the table's current data."""
        return self._external.get(name) or self._stored(name).path

    def exists(self, name: str) -> bool:
        return (
            has_data(self.spark, self._external[name])
            if name in self._external
            else bool(self._version(name))
        )

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        return self._stored(name).partition_by

    def names(self) -> list[str]:
        """List all table names: external tables first, then the rest in layer order."""
        return [name for name in self._folders() if self.exists(name)]

    def read(self, name: str) -> DataFrame:
        return self._scan(self.spark, name)

    def tasks_sized_for(self, names: Iterable[str]) -> AbstractContextManager[None]:
        """Return a ``bounded_tasks`` context for these tables, leaving read errors for their jobs to report."""
        tables = []
        for name in set(names):
            with suppress(*JOB_ERRORS):
                tables.append(self.read(name))
        return bounded_tasks(self.spark, tables)

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from its current contents, and return the new table."""
        return self.publish(name, self.stage(name, df, partition_by))

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        key: str | None = None,
        quick: bool = False,
    ) -> TableVersion:
        """Write the table's next version alongside the current one. Readers do not see it until ``publish``.

        ``quick`` trades slightly larger files for a faster write, and suits text that is always read in full.
        """
        version = self._next_version(name, df, partition_by, key)
        _write_version(
            df, version, "overwrite", **(_FAST_PARQUET_OPTIONS if quick else {})
        )
        return version

    def publish(self, name: str, version: TableVersion) -> DataFrame:
        version.mark(self.spark)
        self._declare(name, version)
        return _read_version(self.spark, version)

    def replace_partitions(self, name: str, df: DataFrame) -> DataFrame:
        """Dynamically overwrite the partitions present in ``df``, leaving files in other partitions untouched."""
        if self.partition_column(name) is None:
            raise ValueError(f"{name} has no partitions")
        _write_version(df, self._stored(name), "overwrite", "dynamic")
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table, creating it if it does not exist, and return the full table."""
        version = self._version(name)
        if version is None:
            return self.replace(name, df)
        if version.schema.simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{name} has the columns {self.read(name).dtypes}, not {df.dtypes}"
            )
        _write_version(df, version, "append")
        return self.read(name)

    def put_batch(
        self, name: str, batch_id: int, df: DataFrame, key: str | None = None
    ) -> DataFrame:
        """Write a micro-batch to its ``batch_id`` partition and return the full table.

        The write is idempotent: a batch replayed after a failure overwrites its previous attempt.
        """
        batch_df = df.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))
        current_version = self._version(name)
        version = current_version or self._next_version(name, batch_df, BATCH_ID, key)
        df.write.parquet(
            f"{version.path}/{BATCH_ID}={batch_id}",
            "overwrite",
            compression=get_parquet_codec(self.spark),
        )
        return self.read(name) if current_version else self.publish(name, version)

    def upsert_batch(
        self,
        name: str,
        batch_id: int,
        df: DataFrame,
        key: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per ``key``. Null is treated as a valid key.

        Uses merge-on-read to avoid the cost of rewriting a large table: each batch writes only its own rows, and
        reads and SQL queries return the latest row per key. Batches are periodically compacted into a snapshot.
        """
        if batch_id % batches_per_snapshot == 0 and self.exists(name):
            snapshot = self.read(name).withColumn(
                BATCH_ID, F.lit(batch_id - 1).cast("long")
            )
            self.publish(name, self.stage(name, snapshot, BATCH_ID, key))
        return self.put_batch(name, batch_id, df, key)

    def sql_session(self) -> SparkSession:
        """Create an isolated session that exposes every table to user SQL by its qualified and unqualified names."""
        session = isolated_session(self.spark)
        for name in self.names():
            self.expose(session, name)
        return session

    def expose(self, session: SparkSession, name: str) -> None:
        """Register temporary views of the table's current contents in ``session``."""
        df = self._scan(session, name)
        for view in get_view_names(name):
            df.createOrReplaceTempView(view)

    def _scan(self, session: SparkSession, name: str) -> DataFrame:
        if name in self._external:
            return session.read.parquet(self._external[name])
        return _read_version(session, self._stored(name))

    def _folders(self) -> list[str]:
        layers = [
            layer for layer in list_names(self.spark, self.root) if layer in LAYERS
        ]
        layers.sort(key=LAYERS.index)
        names = [
            f"{layer}.{table}"
            for layer in layers
            for table in list_names(self.spark, f"{self.root}/{layer}")
        ]
        return list(
            dict.fromkeys([*self._external, *filter(_TABLE_NAME_RE.fullmatch, names)])
        )

    def _folder(self, name: str) -> str:
        if name in self._external:
            raise ValueError(f"{name} lies outside the warehouse and is read-only")
        return "/".join([self.root, *split_table_name(name)])

    def _version(self, name: str) -> TableVersion | None:
        return get_current_version(self.spark, self._folder(name))

    def _stored(self, name: str) -> TableVersion:
        version = self._version(name)
        if version is None:
            raise ValueError(f"there is no table {name} in {self.root}")
        return version

    def _next_version(
        self, name: str, df: DataFrame, partition_by: str | None, key: str | None
    ) -> TableVersion:
        current_version = self._version(name)
        if current_version is None:
            collisions = (
                other
                for other in self._folders()
                if plain_name(other).lower() == plain_name(name).lower()
            )
            require_unique_unqualified_names([*filter(self.exists, collisions), name])
        version_number = current_version.number + 1 if current_version else 0
        return TableVersion(
            self._folder(name),
            version_number,
            df.schema.toNullable(),
            partition_by,
            key,
        )

    def _declare(self, name: str, version: TableVersion) -> None:
        """Register a catalog view rather than a table, so that replacing the entry never deletes data files."""
        if self._catalog and has_data(self.spark, version.path):
            layer, table = split_table_name(name)
            source = f"parquet.`{version.path.replace('`', '``')}`"
            query = (
                _LATEST_ROWS_SQL.format(key=version.key, batches=source)
                if version.key
                else f"SELECT * FROM {source}"
            )
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.`{table}` AS {query}")


def _read_version(session: SparkSession, version: TableVersion) -> DataFrame:
    # Spark moves partition columns to the end on read, so restore the original column order.
    df = session.read.schema(version.schema).parquet(version.path).to(version.schema)
    if version.key is None:
        return df
    return session.sql(
        _LATEST_ROWS_SQL.format(key=version.key, batches="{batches}"), batches=df
    )


def _write_version(
    df: DataFrame,
    version: TableVersion,
    mode: str,
    scope: str = "static",
    **options: str,
) -> None:
    # Rebalance to avoid small files while still splitting partitions that are too large for one task.
    output_df = (
        df.hint("rebalance", version.partition_by) if version.partition_by else df
    )
    writer = output_df.write.options(partitionOverwriteMode=scope, **options)
    # Match the row group size to the task size, since a row group cannot be split across read tasks.
    writer = writer.option("parquet.block.size", task_bytes(df.sparkSession))
    writer.parquet(
        version.path, mode, version.partition_by, get_parquet_codec(df.sparkSession)
    )


def describe_tables(warehouse: Warehouse, names: list[str]) -> DataFrame:
    """Return the column names, row count, null count and total string length for each table."""
    return union_all(_describe_table(name, warehouse.read(name)) for name in names)


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    layer, table = split_table_name(name)
    null_counts = [F.count_if(df[index].isNull()) for index in range(len(df.columns))]
    char_counts = [
        total(F.length(df[index]))
        for index, (_, dtype) in enumerate(df.dtypes)
        if dtype == "string"
    ]
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(",".join(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        sum(null_counts, F.lit(0).cast("long")).alias("null_cells"),
        sum(char_counts, F.lit(0).cast("long")).alias("total_chars"),
    )
