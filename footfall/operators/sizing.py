"""Partition sizing by row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, targeting at most ROWS_PER_TASK per task.

    Adaptive query execution sizes partitions by compressed bytes. Narrow rows compress so well that
    a single task would otherwise have to sort or aggregate many millions of them.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, row_count // ROWS_PER_TASK + 1), *keys)
