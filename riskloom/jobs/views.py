"""Publishing the nine reports as named SQL views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.jobs.export import REPORTS, read_report
from riskloom.sources.registers import Registers


def publish_report_views(spark: SparkSession, registers: Registers, as_of: dt.date) -> list[str]:
    """Register each report for ``as_of`` as a temporary view, replacing earlier ones.

    The views are lazy: a query against a view runs the report plan, with
    the caller's filters and projections pushed into it.
    """
    names = []
    for view_name, build in REPORTS.values():
        build(registers, as_of).createOrReplaceTempView(view_name)
        names.append(view_name)
    return names


def publish_store_views(spark: SparkSession, store: str, as_of: dt.date, shared: bool = False) -> list[str]:
    """Register views over the reports stored by the refresh job for ``as_of``.

    Queries read the stored Parquet for that date (partition pruning keeps
    other dates out) instead of recomputing the reports.  With ``shared``
    the views are global temporary views, visible to every session of the
    application as ``global_temp.<name>``.
    """
    names = []
    for report, (view_name, _) in REPORTS.items():
        df = read_report(spark, store, report, as_of).drop("as_of", "run_id")
        (df.createOrReplaceGlobalTempView if shared else df.createOrReplaceTempView)(view_name)
        names.append(f"global_temp.{view_name}" if shared else view_name)
    return names


def view_row_counts(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Rows returned by ``SELECT *`` on each view, one row per view."""
    out = None
    for name in view_names:
        part = spark.sql(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(name).alias("view_name"), F.col("row_count").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out
