"""Helpers for running NumPy and Arrow code in Spark tasks, using small slices to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.llm.columns import pack_row, unpack_row

# Target slice size, in bytes for strings or elements for arrays. Individual values are never split.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Any]


def with_computed_columns(
    df: DataFrame, input_col: Column, schema: str, func: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of ``input_col``, without a shuffle.

    Only ``input_col`` is serialised to the Python workers. Existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        results = (
            func(batch[row_slice]) for batch in batches for row_slice in slices(batch)
        )
        return (
            batch.to_struct_array()
            for batch in _to_record_batches(results, arrow_schema)
        )

    _configure_python_workers(df.sparkSession)
    # Spark does not push filters through a generator, so filtering on a result does not evaluate the UDF twice.
    output_cols = F.inline(F.array(F.arrow_udf(process_batches, spark_schema)("value")))
    result_df = pack_row(df, value=input_col).select("row", output_cols)
    return unpack_row(
        result_df, df.columns, {name: F.col(name) for name in spark_schema.names}
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It may yield any number of rows, as sequences of columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    _configure_python_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return row slices of about ``target_size`` bytes or elements over strings, arrays or structs of them."""
    starts = run_starts(np.cumsum(_lengths(values)) // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class BoundedCache(dict):
    """Cache of a function's results for short string keys. All entries are evicted when it reaches capacity."""

    CAPACITY = 600_000
    LONGEST_KEY = 64

    def __init__(self, function: Callable[[str], Any]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> Any:
        value = self.function(key)
        if len(self) >= self.CAPACITY:
            self.clear()
        if len(key) <= self.LONGEST_KEY:
            self[key] = value
        return value


def _lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_lengths, values.flatten()))
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def _to_record_batches(
    results: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
    # Python workers are reused across tasks, so release unused Arrow memory.
    pa.default_memory_pool().release_unused()


def _configure_python_workers(spark: SparkSession) -> None:
    """Set defaults for the session's Python workers without overriding existing settings. Results are unaffected."""
    # Spark's default 64 MB batch is buffered several times off-heap, and that memory is never released.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_SIZE)
    # Local sessions may run from a source checkout, whereas clusters have the library installed.
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).resolve().parents[2])
        )
