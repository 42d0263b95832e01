"""Ordering operators: relative tiers, top-k lists and global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import first_match


def tiers(df: DataFrame, order: Sequence[Column], labels: Sequence[str], out_col: str) -> DataFrame:
    """Split rows into ``len(labels)`` tiles along ``order`` and label each tile.

    Tiles are as equal as possible and earlier tiles take the extra rows
    (10 rows give 4/3/3).  The window has no partition, so apply this only to
    aggregated rows, one per theme or unit, never to register rows.
    """
    tile = F.ntile(len(labels)).over(Window.orderBy(*order))
    label = first_match([(tile == i + 1, lab) for i, lab in enumerate(labels)], None)
    return df.withColumn(out_col, label)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k as ``rank_col``.

    Spark plans the limit as a per-partition top-k followed by a merge, so
    only ``k`` rows per partition cross the network; the numbering window then
    runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_col, *[c for c in df.columns]).orderBy(rank_col)


def global_row_number(df: DataFrame, order: Sequence[Column], out_col: str = "row_no",
                      num_partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` without moving all rows to one task.

    Rows are range-partitioned on the order keys and sorted inside each
    partition, and each row is tagged with its partition and position.  The
    range bounds come from sampling, which differs between jobs, so the
    tagged rows are written once as a reliable checkpoint in the shared
    checkpoint folder; counting and numbering then read the same partitions,
    also after an executor is lost.  Each row's number is its partition's
    offset plus its position inside the partition.  The offsets table holds
    one row per partition, so broadcasting it is bounded.  The output keeps
    the global order partition by partition.
    """
    from riskloom.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        out_col, (F.col("_offset") + position + 1).cast("long"))
    return numbered.select(out_col, *df.columns)
