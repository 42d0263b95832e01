"""Patterns that point to a common cause: incidents in quick succession, and controls that fail together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where
from riskloom.plans.assurance import RATED
from riskloom.session import run_folder


def incident_bursts(incidents: DataFrame, gap_days: int = 7, min_incidents: int = 3) -> DataFrame:
    """Runs of incidents on one application, each at most ``gap_days`` (1 or more) times 24 hours after the one before.

    Incidents of one day always belong together, so an application's incidents are summed by day before its days
    are put in order.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be 1 or more")
    opened = F.col("opened_at")
    distinct = incidents.filter(F.col("application_id").isNotNull()).select("incident_id", "application_id", "severity", "sla_breached", "opened_at").distinct()
    days = distinct.groupBy("application_id", opened.cast("date").alias("day")).agg(
        F.min(opened).alias("first"), F.max(opened).alias("last"), F.count(F.lit(1)).alias("incidents"),
        count_where(F.col("severity").isin(*P.HIGH_INCIDENT_SEVERITIES)).alias("high"), count_where(F.col("sla_breached") == 1).alias("breached"))
    in_order = Window.partitionBy("application_id").orderBy("day")
    apart = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(F.lit(gap_days))
    days = days.withColumn("apart", F.coalesce(apart, F.lit(False))).withColumn("burst", F.count_if("apart").over(in_order))
    return days.groupBy("application_id", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("incidents").alias("incidents"),
        F.sum("high").alias("high_severity_incidents"), F.sum("breached").alias("sla_breached_incidents"),
    ).filter(F.col("incidents") >= min_incidents).drop("burst")


def controls_failing_together(control_tests: DataFrame, controls: DataFrame, risks: DataFrame, min_cases: int = 2, min_share: float = 0.001) -> DataFrame:
    """Sets of control names that failed in the same month on the same application, and how often all of them did.

    The sets are those found in ``min_cases`` months of an application, and in ``min_share`` of the ones where
    anything failed, by frequent-pattern growth.  ``together_share`` relates them to the cases in which all names of a set were
    tested and at least one failed.  Tests are reduced to one row per control and month before any join, however
    many a control has.
    """
    from pyspark.ml.fpm import FPGrowth

    rated = control_tests.filter(F.col("test_result").isin(*RATED)).groupBy("control_id", F.trunc("test_date", "month").alias("month")).agg(
        F.max(F.col("test_result") == P.RESULT_FAIL).alias("failed"))
    names = controls.select("control_id", "risk_id", "control_name").distinct().join(risks.select("risk_id", "application_id").distinct(), "risk_id")
    outcome = rated.join(names.filter("application_id IS NOT NULL"), "control_id").groupBy("application_id", "month", "control_name").agg(F.max("failed").alias("failed"))
    name = F.col("control_name")
    # A case holds each name once.  Equal cases count together from here on.
    cases = outcome.groupBy("application_id", "month").agg(
        F.array_sort(F.collect_set(name)).alias("tested"), F.array_sort(F.collect_set(F.when(F.col("failed"), name))).alias("failed")).filter(F.size("failed") > 0)
    spark, stored = cases.sparkSession, run_folder(cases.sparkSession, "control-cases")
    cases.select("tested", "failed").write.parquet(stored)
    cases = spark.read.parquet(stored)
    total = cases.count()
    # The sets are counted exactly; half a case less keeps a set at the very limit whatever the rounding.
    least = max(min_cases, min_share * total) - 0.5
    sets = FPGrowth(itemsCol="failed", minSupport=min(1.0, max(0.0, least / max(1, total)))).fit(cases).freqItemsets
    sets = sets.filter((F.size("items") > 1) & (F.col("freq") >= min_cases) & (F.col("freq") >= min_share * total)).select(F.array_sort("items").alias("items"), F.col("freq").alias("cases"))
    kinds = cases.groupBy("tested", "failed").count()
    kinds = kinds.filter(F.size("tested") > 1).withColumn("item", F.explode("tested"))
    all_tested = F.size(F.array_except("items", "tested")) == 0
    met = sets.withColumn("item", F.get("items", F.lit(0))).join(kinds, "item").filter(all_tested & F.arrays_overlap("items", "failed"))
    return met.groupBy("items", "cases").agg(F.sum("count").alias("met")).select(
        F.array_join("items", " + ").alias("control_names"), F.size("items").alias("names"), "cases", (F.col("cases") / F.col("met")).alias("together_share"))
