"""Idempotent micro-batch sinks.

A streaming aggregation in update mode emits, per micro-batch, the groups
whose figures changed.  ``write_changelog`` stores them under the batch id
with dynamic partition overwrite, so a batch that is replayed after a
restart replaces its own earlier output instead of adding to it.
``latest_rows`` then gives the current figures: the newest row per key.

``compact_changelog`` writes those current figures as a snapshot tagged with
the last batch id it covers; readers then take the newest snapshot plus
only the batches after it, so reads stop growing with the stream's history.
Nothing is deleted: retiring old batch partitions is left to housekeeping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.registers import is_missing


def write_changelog(batch: DataFrame, batch_id: int, path: str) -> None:
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def newest_snapshot(spark: SparkSession, path: str) -> int | None:
    """The last batch id covered by the newest snapshot, if there is one."""
    try:
        snapshots = spark.read.parquet(_snapshot_path(path))
    except AnalysisException as error:  # no snapshot written yet
        if not is_missing(error):
            raise
        return None
    return snapshots.agg(F.max("upto").alias("m")).first()["m"]


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], value_cols: Sequence[str],
                through: int | None = None) -> DataFrame:
    """Newest row per key (NULL keys form their own group), from the newest snapshot on.

    ``through`` limits the batches read, so a snapshot can be built while the
    stream keeps writing later batches.
    """
    log = spark.read.parquet(path)
    if through is not None:
        log = log.filter(F.col("batch_id") <= through)
    upto = newest_snapshot(spark, path)
    if upto is not None and (through is None or upto <= through):
        snapshot = (spark.read.parquet(_snapshot_path(path)).filter(F.col("upto") == upto)
                    .select(*keys, *value_cols, F.col("upto").cast("long").alias("batch_id")))
        log = log.filter(F.col("batch_id") > upto).select(*keys, *value_cols, "batch_id").unionByName(snapshot)
    newest = F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str], value_cols: Sequence[str]) -> int | None:
    """Snapshot the current rows up to the last stored batch; returns that batch id."""
    last = spark.read.parquet(path).agg(F.max("batch_id").alias("m")).first()["m"]
    if last is None or last == newest_snapshot(spark, path):
        return None
    current = latest_rows(spark, path, keys, value_cols, through=last)
    (current.withColumn("upto", F.lit(last).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(_snapshot_path(path)))
    return last
