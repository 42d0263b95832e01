"""Per-application risk profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import is_open
from riskloom.operators.figures import attach_figures
from riskloom.plans.controls import score_controls, summary_of
from riskloom.sources.registers import Registers


def application_risk_profile(r: Registers, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """One row per application: open and high risks, controls and weak controls, incidents."""
    risk_id = F.col("risk_id")
    open_risk = is_open("risk_status", P.CLOSED)
    risks = r.risks.groupBy("application_id").agg(
        F.countDistinct(F.when(open_risk, risk_id)).alias("open_risks"),
        F.countDistinct(F.when(open_risk & (F.col("residual_score") >= policy.high_residual), risk_id))
        .alias("high_residual_risks"))
    scored = score_controls(r.controls, summary_of(r), policy)
    owners = r.risks.select("risk_id", "application_id").filter(F.col("application_id").isNotNull()).distinct()
    controls = scored.select("control_id", "risk_id", "control_effectiveness").join(owners, "risk_id", "inner")
    ctl = controls.groupBy("application_id").agg(
        F.countDistinct("control_id").alias("total_controls"),
        F.countDistinct(F.when(F.col("control_effectiveness") != P.EFFECTIVE, F.col("control_id")))
        .alias("weak_controls"))
    inc = r.incidents.groupBy("application_id").agg(
        F.countDistinct("incident_id").alias("total_incidents"),
        F.countDistinct(F.when(F.col("severity").isin(*P.HIGH_INCIDENT_SEVERITIES), F.col("incident_id")))
        .alias("high_severity_incidents"))
    spine = r.applications.select("application_id", "business_unit", "criticality")
    return attach_figures(spine, "application_id", [risks, ctl, inc]).select(
        "application_id", "business_unit", "criticality", "open_risks", "high_residual_risks",
        "total_controls", "weak_controls", "total_incidents", "high_severity_incidents")
