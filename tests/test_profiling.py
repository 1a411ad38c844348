from __future__ import annotations

from pyspark.sql import functions as F

from tallyward.quality.profiling import profile_columns
from tests.comparison import assert_rows
from tests.support import stages_run


def test_peak_task_memory_does_not_grow_with_column_count(spark):
    def measure_peak_scan_memory(num_columns: int) -> float:
        df = spark.range(0, 200_000, 1, 2).select(
            *[F.col("id").cast("string").alias(f"c{n}") for n in range(num_columns)]
        )
        expected = [("t", name, 200_000, 0, 0, 0, 200_000, 6) for name in df.columns]
        with stages_run(spark) as stages:
            assert_rows(profile_columns({"t": df}), expected)
        return max(
            stage.peakExecutionMemory() / stage.numTasks()
            for stage in stages
            if stage.inputRecords()
        )

    assert measure_peak_scan_memory(8) < 1.2 * measure_peak_scan_memory(1)
