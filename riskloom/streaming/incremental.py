"""Incremental intake of the control test feed by arrival time.

Each run appends the rows that arrived after the last committed high-water
mark and no later than the run's cutoff.  A run writes its rows into a
partition named after its starting mark, with dynamic partition overwrite,
and only then commits its new mark to the state table.  So:

* a run stopped before committing is redone from the same mark and
  overwrites its own partial partition, loading no row twice;
* readers only see partitions whose run committed (``read_loaded``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.sources.registers import is_missing
from riskloom.functions.columns import count_where

STATE_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("low_mark", T.TimestampNTZType()),
    T.StructField("high_mark", T.TimestampNTZType()),
])

def ntz_lit(value: dt.datetime):
    """A timestamp literal without time zone, independent of the session clock."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _state(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(STATE_SCHEMA).parquet(f"{target}/_state")


def _ensure_state(spark: SparkSession, target: str) -> None:
    """Create an empty state table the first time a target is used."""
    path = f"{target}/_state"
    try:
        spark.read.schema(STATE_SCHEMA).parquet(path).limit(1).collect()
    except AnalysisException as error:  # no state folder yet
        if not is_missing(error):
            raise
        spark.createDataFrame([], STATE_SCHEMA).write.mode("append").parquet(path)


def high_water_mark(spark: SparkSession, target: str) -> dt.datetime | None:
    """The newest committed cutoff (None before the first run)."""
    _ensure_state(spark, target)
    row = _state(spark, target).agg(F.max("high_mark").alias("m")).first()
    return row["m"]


def load_increment(spark: SparkSession, source: DataFrame, target: str, cutoff: dt.datetime) -> str | None:
    """Append rows with loaded_at after the last cutoff (any, in the first run) up to this one to ``target``; returns the batch name, if any."""
    low = high_water_mark(spark, target)
    if low is not None and cutoff <= low:
        return None
    batch = low.strftime("%Y%m%dT%H%M%S%f") if low else "first"
    rows = source.filter(F.col("loaded_at") <= ntz_lit(cutoff))
    if low is not None:
        rows = rows.filter(F.col("loaded_at") > ntz_lit(low))
    (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{target}/data"))
    commit = spark.createDataFrame([(batch, low, cutoff)], STATE_SCHEMA)
    commit.write.mode("append").parquet(f"{target}/_state")
    return batch


def read_loaded(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The loaded test table: rows of committed runs only."""
    committed = _state(spark, target).select("batch").distinct()
    stored = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    data = spark.read.schema(stored).parquet(f"{target}/data")
    return data.join(committed, "batch", "left_semi").drop("batch")


def intake_by_month(loaded: DataFrame) -> DataFrame:
    """Rows, distinct test ids and late rows per calendar month of arrival."""
    deadline = F.col("test_date").cast("timestamp_ntz") + F.expr("INTERVAL 30 DAYS")
    return loaded.groupBy(F.trunc(F.col("loaded_at").cast("date"), "month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.countDistinct("test_id").alias("distinct_test_ids"),
        count_where(F.col("loaded_at") >= deadline).alias("late_rows"))


INTAKE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS rows_loaded,
       CAST(count(DISTINCT test_id) AS BIGINT) AS distinct_test_ids,
       CAST(count(*) FILTER (WHERE loaded_at >= CAST(test_date AS TIMESTAMP) + INTERVAL 30 DAY) AS BIGINT)
         AS late_rows
FROM control_tests GROUP BY 1"""
