"""The management worklist and the rollups built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where, first_match
from riskloom.plans.actions import overdue_actions, trace_actions
from riskloom.plans.controls import control_effectiveness, summary_of
from riskloom.plans.risks import high_residual_risks, risk_base_of
from riskloom.sources.registers import Registers

ITEM_COLUMNS = ["item_type", "item_id", "item_title", "business_unit", "application_name", "owner",
                "priority_score", "severity", "recommended_action"]


def attention_items(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """High residual risks, weak or untested controls and overdue actions in one list.

    The three sources are projected to one shape and unioned; overdue
    actions are traced to their unit and application with fallbacks.
    """
    base = risk_base_of(r, as_of)

    risks = high_residual_risks(base, policy).select(
        F.lit(P.ITEM_RISK).alias("item_type"), F.col("risk_id").alias("item_id"),
        F.col("risk_title").alias("item_title"), "business_unit", "application_name",
        F.col("risk_owner").alias("owner"), F.col("residual_score").cast("long").alias("priority_score"),
        F.col("residual_rating").alias("severity"),
        F.col("recommended_management_action").alias("recommended_action"))

    weak_verdicts = [v for v, _ in P.CONTROL_ACTIONS]
    ce = r.control_effectiveness
    if ce is None:
        ce = control_effectiveness(r.controls, r.control_tests, base, policy, summary=summary_of(r))
    controls = ce.filter(F.col("control_effectiveness").isin(*weak_verdicts)).select(
        F.lit(P.ITEM_CONTROL).alias("item_type"), F.col("control_id").alias("item_id"),
        F.col("control_name").alias("item_title"), "business_unit", "application_name",
        F.col("control_owner").alias("owner"),
        (F.col("failed_tests") + F.col("partial_tests")).cast("long").alias("priority_score"),
        F.col("control_effectiveness").alias("severity"),
        first_match([(F.col("control_effectiveness") == v, a) for v, a in P.CONTROL_ACTIONS], None)
        .alias("recommended_action"))

    if r.traced_actions is None:
        overdue = overdue_actions(r.issues_actions, as_of, policy)
        traced = trace_actions(overdue, base, r.controls, r.control_tests, r.incidents, r.applications)
    else:
        traced = overdue_actions(r.traced_actions, as_of, policy, keep=["business_unit", "application_name"])
    actions = traced.select(
        F.lit(P.ITEM_ACTION).alias("item_type"), F.col("action_id").alias("item_id"),
        F.col("action_title").alias("item_title"), "business_unit", "application_name",
        F.col("action_owner").alias("owner"), F.col("days_overdue").alias("priority_score"),
        "severity", F.col("action_priority").alias("recommended_action"))

    return risks.unionByName(controls).unionByName(actions)


def attention_by_unit(items: DataFrame) -> DataFrame:
    """Items, distinct items and highest priority score per (unit, item type)."""
    return items.groupBy("business_unit", "item_type").agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("item_id").alias("distinct_items"),
        F.max("priority_score").alias("max_priority_score"))


def owner_workload(items: DataFrame) -> DataFrame:
    """Attention items per owner (exact text, NULL one group), by item type."""
    t = F.col("item_type")
    out = items.groupBy("owner").agg(
        count_where(t == P.ITEM_RISK).alias("risk_items"),
        count_where(t == P.ITEM_CONTROL).alias("control_items"),
        count_where(t == P.ITEM_ACTION).alias("action_items"),
        F.max("priority_score").alias("max_priority_score"))
    return out.select("owner", "risk_items", "control_items", "action_items",
                      (F.col("risk_items") + F.col("control_items") + F.col("action_items")).alias("total_items"),
                      "max_priority_score")
