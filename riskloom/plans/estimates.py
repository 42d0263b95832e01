"""Fast approximate figures for very large registers.

Distinct counts use DataSketches HLL sketches and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches from every task, so
the cost is one pass and a small, fixed-size state per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import is_open
from riskloom.plans.actions import overdue_actions
from riskloom.plans.scorecards import controls_in_risks, open_traced_actions, unit_spine
from riskloom.plans.risks import risk_base
from riskloom.sources.registers import Registers

# Size of the distinct-count sketches (log2 of the register count).  Small
# groups are counted from the stored hash coupons, practically exactly; large
# ones have a relative standard error of about 1.04 / sqrt(2**16) = 0.4%, with
# at most 32 KB of state per group and task.
DISTINCT_LG_K = 16
# Rank accuracy of the quantile summaries: ranks are off by at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_unit_distinct_counts(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                                policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Sketch estimates of the executive summary's distinct counts per unit of its spine."""
    del as_of  # the distinct counts do not depend on the date
    base = risk_base(r.risks, r.applications)

    def approx(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, DISTINCT_LG_K)).cast("double").alias(c)

    risks = (base.filter(is_open("risk_status", P.CLOSED)).groupBy("business_unit")
             .agg(approx("application_id").alias("applications_with_risks"),
                  approx("risk_id").alias("total_risks")))
    controls = (controls_in_risks(r, ["business_unit"], policy, base).groupBy("business_unit")
                .agg(approx("control_id").alias("total_controls")))
    apps = r.applications.select("application_id", "business_unit")
    incidents = (r.incidents.join(apps, "application_id", "left").groupBy("business_unit")
                 .agg(approx("incident_id").alias("total_incidents")))
    actions = (open_traced_actions(r, base).groupBy("business_unit")
               .agg(approx("action_id").alias("open_actions")))
    out = unit_spine(r.applications)
    for fig in (risks, controls, incidents, actions):
        out = out.join(fig, "business_unit", "left")
    cols = ["applications_with_risks", "total_risks", "total_controls", "total_incidents", "open_actions"]
    return out.select("business_unit", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def residual_score_quantiles(risks: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of residual score per theme, over open risks."""
    scored = risks.filter(is_open("risk_status", P.CLOSED) & F.col("residual_score").isNotNull())
    q = F.percentile_approx("residual_score", [0.5, 0.9], QUANTILE_ACCURACY)
    out = scored.groupBy("risk_category").agg(F.count(F.lit(1)).alias("open_risks"), q.alias("_q"))
    return out.select("risk_category", "open_risks", F.col("_q")[0].cast("int").alias("p50"),
                      F.col("_q")[1].cast("int").alias("p90"))


def days_overdue_quantiles(actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of days overdue per action severity."""
    overdue = overdue_actions(actions, as_of)
    q = F.percentile_approx("days_overdue", [0.5, 0.9], QUANTILE_ACCURACY)
    out = overdue.groupBy("severity").agg(F.count(F.lit(1)).alias("actions"), q.alias("_q"))
    return out.select("severity", "actions", F.col("_q")[0].cast("long").alias("p50_days"),
                      F.col("_q")[1].cast("long").alias("p90_days"))


def overdue_owner_heavy_hitters(actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF,
                                min_share_pct: int = 1) -> DataFrame:
    """Owners holding at least ``min_share_pct`` percent of overdue actions.

    Counts per owner are combined inside each task before the shuffle, so a
    single pass yields exact counts (well within the allowed error); the
    total is a scalar subquery evaluated by Spark, not on the driver.
    """
    overdue = overdue_actions(actions, as_of).select("action_owner")
    counts = overdue.groupBy("action_owner").agg(F.count(F.lit(1)).alias("estimated_actions"))
    total = counts.select(F.sum("estimated_actions")).scalar()
    return counts.filter(F.col("estimated_actions") * 100 >= total * min_share_pct)
