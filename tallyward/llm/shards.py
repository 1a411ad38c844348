"""Sharded search with bounded memory: each task loads one shard at a time and streams probe batches against it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.batches import Columns, map_batches, run_starts

Search = Callable[[pa.RecordBatch], Iterable[Columns]]


def probe_shards(
    entries: DataFrame,
    probes: DataFrame,
    schema: str,
    load_shard: Callable[[pa.RecordBatch], Search],
) -> DataFrame:
    """Co-partition ``entries`` and ``probes`` by ``shard`` in a single shuffle, then search each shard.

    ``load_shard`` receives all entries of a shard, so the caller must bound the shard size. It returns a search
    function that is called once per probe batch and yields columns matching ``schema``. The probe count is unbounded.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_batches in groupby(
            _split_batches_by_shard(batches), lambda batch: batch["shard"][0]
        ):
            entry_batches, search = [], None
            for batch in shard_batches:
                if not batch["is_probe"][0].as_py():
                    entry_batches.append(batch)
                elif entry_batches:
                    search = search or load_shard(pa.concat_batches(entry_batches))
                    yield from search(batch)

    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    combined = entries.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        num_partitions, F.pmod("shard", F.lit(num_partitions)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard", "is_probe"), schema, search_partition
    )


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``shard`` or ``is_probe`` changes."""
    for batch in batches:
        boundaries = np.union1d(
            *(
                run_starts(batch[name].to_numpy(zero_copy_only=False))
                for name in ("shard", "is_probe")
            )
        )
        for start, end in pairwise([*boundaries.tolist(), len(batch)]):
            yield batch[start:end]
