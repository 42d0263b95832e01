"""Backfilling the ranked executive summary at month ends."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import date_lit
from riskloom.plans.history import action_backlog
from riskloom.plans.scorecards import executive_summary_over_dates
from riskloom.sources.registers import Registers

BACKFILL_COLUMNS = ["as_of", "business_unit", "risk_exposure_score", "executive_rag", "open_actions",
                    "overdue_actions"]

BACKLOG_SCHEMA = "as_of date, business_unit string, open_actions long, overdue_actions long"


def month_ends(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every last day of a month from ``start`` to ``end`` inclusive."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        d = dt.date(y, m, calendar.monthrange(y, m)[1])
        if start <= d <= end:
            out.append(d)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def backfill_summary(spark: SparkSession, registers: Registers, start: dt.date, end: dt.date, store: str,
                     policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Compute the ranked summary at each month end and store it under its date.

    All dates are computed in one pass over the registers.  The table is
    partitioned by ``as_of`` and written with dynamic partition overwrite,
    so re-running one month replaces only that month.  Returns the stored
    rows of the requested range, none if it has no month end.
    """
    dates = month_ends(start, end)
    if not dates:
        return executive_summary_over_dates(registers, [end], policy).select(*BACKFILL_COLUMNS).filter(F.lit(False))
    rows = executive_summary_over_dates(registers, dates, policy).select(*BACKFILL_COLUMNS)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(store))
    stored = spark.read.parquet(store)
    return stored.filter((F.col("as_of") >= date_lit(start)) & (F.col("as_of") <= date_lit(end))).select(
        *BACKFILL_COLUMNS)


def backfill_backlog(spark: SparkSession, changes: DataFrame, registers: Registers, start: dt.date, end: dt.date, store: str) -> DataFrame:
    """Store the remediation backlog per business unit at each month end under its date, and return the range.

    A rerun of some months replaces only those, also where a month has no open action any more.
    """
    dates = month_ends(start, end)
    rows = action_backlog(changes, registers, dates or [end])
    if not dates:
        return rows.filter(F.lit(False))
    # Every month gets a row without a unit, so that its partition is replaced in any case.
    marks = spark.createDataFrame([(d, None, None, None) for d in dates], BACKLOG_SCHEMA)
    (rows.unionByName(marks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("as_of").parquet(store))
    stored = spark.read.schema(BACKLOG_SCHEMA).parquet(store)
    return stored.filter(F.col("as_of").between(start, end) & F.col("open_actions").isNotNull()).select(rows.columns)
