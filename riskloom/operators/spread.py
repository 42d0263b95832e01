"""Tasks whose number follows the data, for steps that hold all their rows in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, out by ``keys`` so that a task gets about ``ROWS_PER_TASK`` of them.

    Left alone, Spark merges partitions up to a size in compressed bytes.  Narrow rows compress so well that
    sorting and grouping such a partition takes some fifty times that size in memory.
    """
    return df.repartition(1 + rows // ROWS_PER_TASK, *keys)
