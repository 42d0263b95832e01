"""Theme and business-unit scorecards.

Every figure is aggregated to one row per group before it meets the spine,
so register rows never fan out across joins, and the only unpartitioned
windows (the relative tiers) run over one row per theme or unit.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import (count_where, date_lit, first_match, fold_text, is_open,
                                        rounded_ratio_2dp, weighted_sum)
from riskloom.operators.figures import attach_figures
from riskloom.operators.ranking import tiers
from riskloom.plans.actions import trace_actions
from riskloom.plans.controls import score_controls, summary_of
from riskloom.plans.risks import risk_base, risk_base_of
from riskloom.sources.registers import Registers

SUMMARY_COLUMNS = [
    "business_unit", "applications_with_risks", "total_risks", "high_residual_risks",
    "avg_residual_score", "total_controls", "failed_control_tests", "partial_control_tests",
    "total_incidents", "high_severity_incidents", "sla_breached_incidents", "open_actions",
    "overdue_actions", "risk_exposure_score", "executive_rag",
]

THEME_COLUMNS = [
    "risk_category", "total_risks", "high_residual_risks", "avg_residual_score", "total_controls",
    "failed_control_tests", "partial_control_tests", "open_actions", "overdue_actions",
    "theme_risk_score", "theme_priority",
]


def mean_2dp(c: str) -> Column:
    """Mean of the non-NULL values, rounded half up to two decimals; NULL if none."""
    return rounded_ratio_2dp(F.sum(c), F.count(c))


def is_high(policy: P.Policy) -> Column:
    return F.col("residual_score") >= policy.high_residual


# ---------------------------------------------------------------- rollups by group key

def open_risk_rollup(risks: DataFrame, keys: Sequence[str], policy: P.Policy = P.DEFAULT_POLICY,
                     distinct: bool = False, unscored: Column | None = None) -> DataFrame:
    """Open-risk counts and mean residual score per group.

    With ``distinct`` the risks and applications are counted once each
    (the unit view); otherwise rows are counted (the theme view).
    ``unscored`` is the mean of a group without any score, NULL by default.
    """
    return risks.filter(is_open("risk_status", P.CLOSED)).groupBy(*keys).agg(*risk_figures(policy, distinct, unscored))


def risk_figures(policy: P.Policy, distinct: bool, unscored: Column | None = None) -> list[Column]:
    """The aggregates of ``open_risk_rollup``."""
    counts = ([F.countDistinct("application_id").alias("applications_with_risks"),
               F.countDistinct("risk_id").alias("total_risks")] if distinct
              else [F.count(F.lit(1)).alias("total_risks")])
    mean = mean_2dp("residual_score")
    return [*counts, count_where(is_high(policy)).alias("high_residual_risks"),
            (mean if unscored is None else F.when(F.count("residual_score") == 0, unscored).otherwise(mean)).alias("avg_residual_score")]


def exposure_subtotals(base: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Open-risk figures by unit, theme and criticality, with every subtotal up to the grand total.

    ``all_units``, ``all_themes`` and ``all_criticalities`` tell a total, whose column is NULL, from a group of rows
    that have NULL there.
    """
    keys = {"business_unit": "all_units", "risk_category": "all_themes", "criticality": "all_criticalities"}
    totals = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    grouped = base.filter(is_open("risk_status", P.CLOSED)).cube(*keys)
    figures = ["applications_with_risks", "total_risks", "high_residual_risks", "avg_residual_score"]
    return grouped.agg(*totals, *risk_figures(policy, distinct=True)).select(*keys, *keys.values(), *figures)


def control_rollup(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct controls and summed failed and partial tests per group of control rows."""
    return scored.groupBy(*keys).agg(
        F.countDistinct("control_id").alias("total_controls"),
        F.sum("failed_tests").cast("long").alias("failed_control_tests"),
        F.sum("partial_tests").cast("long").alias("partial_control_tests"),
    )


def action_rollup(actions: DataFrame, keys: Sequence[str], as_of: dt.date) -> DataFrame:
    """Distinct open actions and overdue rows per group of traced open actions."""
    return (actions.filter(is_open("status", P.CLOSED)).groupBy(*keys)
            .agg(F.countDistinct("action_id").alias("open_actions"),
                 count_where(F.col("due_date") < date_lit(as_of)).alias("overdue_actions")))


def incident_rollup(incidents: DataFrame, applications: DataFrame) -> DataFrame:
    """Incidents, high-severity incidents and SLA breaches per unit of the affected application."""
    apps = applications.select("application_id", "business_unit")
    return (incidents.join(apps, "application_id", "left").groupBy("business_unit")
            .agg(F.countDistinct("incident_id").alias("total_incidents"),
                 count_where(F.col("severity").isin(*P.HIGH_INCIDENT_SEVERITIES)).alias("high_severity_incidents"),
                 count_where(F.col("sla_breached") == 1).alias("sla_breached_incidents")))


def controls_in_risks(r: Registers, risk_cols: Sequence[str], policy: P.Policy = P.DEFAULT_POLICY,
                      base: DataFrame | None = None) -> DataFrame:
    """Scored control rows with the named risk-base columns attached by ``risk_id``."""
    if r.control_effectiveness is not None:
        return r.control_effectiveness
    scored = score_controls(r.controls, summary_of(r), policy)
    src = r.risks if base is None else base
    return scored.join(src.select("risk_id", *risk_cols), "risk_id", "left")


def theme_risk_rollup(risks: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    return open_risk_rollup(risks, ["risk_category"], policy)


def theme_control_rollup(r: Registers, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    # Categories come from the risk register alone: applications are unique by id,
    # so joining them first would not change any control row.
    return control_rollup(controls_in_risks(r, ["risk_category"], policy), ["risk_category"])


def theme_action_rollup(actions: DataFrame, risks: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Open Risk-sourced actions per theme of every risk row they name."""
    linked = (actions.filter(F.col("source_type") == P.SOURCE_RISK)
              .select("action_id", "status", "due_date", F.col("linked_record_id").alias("risk_id"))
              .join(risks.select("risk_id", "risk_category"), "risk_id", "inner"))
    return action_rollup(linked, ["risk_category"], as_of)


def unit_risk_rollup(base: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    return open_risk_rollup(base, ["business_unit"], policy, distinct=True)


def unit_control_rollup(r: Registers, policy: P.Policy = P.DEFAULT_POLICY, base: DataFrame | None = None) -> DataFrame:
    base = risk_base(r.risks, r.applications) if base is None else base
    return control_rollup(controls_in_risks(r, ["business_unit"], policy, base), ["business_unit"])


def open_traced_actions(r: Registers, base: DataFrame, fallback_unit: str = P.FALLBACK_UNIT, keep: Sequence[str] = ()) -> DataFrame:
    """Open actions traced to their business unit (filtered before the route joins), with the columns in ``keep``."""
    traced = r.traced_actions
    if traced is None:
        actions = (r.issues_actions.filter(is_open("status", P.CLOSED))
                   .select("action_id", "source_type", "linked_record_id", "status", "due_date", *keep))
        traced = trace_actions(actions, base, r.controls, r.control_tests, r.incidents, r.applications)
    if fallback_unit != P.FALLBACK_UNIT:
        traced = traced.withColumn("business_unit", F.when(
            F.col("business_unit") == P.FALLBACK_UNIT, F.lit(fallback_unit)).otherwise(F.col("business_unit")))
    return traced


def unit_action_rollup(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, base: DataFrame | None = None) -> DataFrame:
    base = risk_base(r.risks, r.applications) if base is None else base
    return action_rollup(open_traced_actions(r, base), ["business_unit"], as_of)


def unit_spine(applications: DataFrame, fallback_unit: str = P.FALLBACK_UNIT) -> DataFrame:
    """Distinct units of the application register (NULL included) plus the fallback unit."""
    units = applications.select("business_unit")
    fallback = units.sparkSession.range(1).select(F.lit(fallback_unit).alias("business_unit"))
    return units.unionByName(fallback).distinct()


# ---------------------------------------------------------------- theme report

def risk_themes(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """One row per theme of open risks with control and action figures, score and priority tier."""
    spine = theme_risk_rollup(r.risks, policy)
    figures = [theme_control_rollup(r, policy), theme_action_rollup(r.issues_actions, r.risks, as_of)]
    combined = attach_figures(spine, "risk_category", figures)
    scored = combined.withColumn("theme_risk_score", weighted_sum({
        "high_residual_risks": policy.w_high_risk,
        "failed_control_tests": policy.w_failed_test,
        "overdue_actions": policy.w_overdue_action,
    }))
    order = [F.col("theme_risk_score").desc(), F.col("risk_category").asc_nulls_first()]
    return tiers(scored, order, P.THEME_TIER_LABELS, "theme_priority").select(*THEME_COLUMNS)


# ---------------------------------------------------------------- executive summary

def exposure_score(policy: P.Policy) -> Column:
    return weighted_sum({
        "high_residual_risks": policy.w_high_risk,
        "failed_control_tests": policy.w_failed_test,
        "overdue_actions": policy.w_overdue_action,
        "high_severity_incidents": policy.w_high_incident,
    })


def fixed_rag(score: Column, policy: P.Policy) -> Column:
    return first_match([(score >= policy.red, "Red"), (score >= policy.amber, "Amber")], "Green")


def unit_figures(r: Registers, policy: P.Policy, fallback_unit: str = P.FALLBACK_UNIT):
    """The date-independent unit figures and the open traced actions they share."""
    base = risk_base_of(r)
    spine = unit_spine(r.applications, fallback_unit)
    figures = [
        open_risk_rollup(base, ["business_unit"], policy, distinct=True, unscored=no_score()),
        control_rollup(controls_in_risks(r, ["business_unit"], policy, base), ["business_unit"]),
        incident_rollup(r.incidents, r.applications),
    ]
    return spine, figures, open_traced_actions(r, base, fallback_unit)


def no_score() -> Column:
    return F.lit(0).cast("decimal(5,2)")


def finish_summary(combined: DataFrame, policy: P.Policy) -> DataFrame:
    """Scores and rating; a unit without risks averages 0.00, one beyond what the column holds stays NULL."""
    scored = combined.withColumn("avg_residual_score",
                                 F.when(F.col("total_risks") > 0, F.col("avg_residual_score")).otherwise(no_score()))
    scored = scored.withColumn("risk_exposure_score", exposure_score(policy))
    return scored.withColumn("executive_rag", fixed_rag(F.col("risk_exposure_score"), policy))


def executive_summary(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, policy: P.Policy = P.DEFAULT_POLICY,
                      fallback_unit: str = P.FALLBACK_UNIT) -> DataFrame:
    """One row per business unit with figures, weighted exposure score and fixed-threshold RAG."""
    spine, figures, traced = unit_figures(r, policy, fallback_unit)
    figures.append(action_rollup(traced, ["business_unit"], as_of))
    combined = attach_figures(spine, "business_unit", figures, keep_null=["avg_residual_score"])
    return finish_summary(combined, policy).select(*SUMMARY_COLUMNS)


def rank_units(summary: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Replace the fixed RAG by thirds of the exposure-score order (Red for the top third)."""
    order = [F.col("risk_exposure_score").desc(), F.col("business_unit").asc_nulls_first()]
    if not partition:
        return tiers(summary, order, P.UNIT_TIER_LABELS, "executive_rag")
    tile = F.ntile(3).over(Window.partitionBy(*partition).orderBy(*order))
    label = first_match([(tile == i + 1, lab) for i, lab in enumerate(P.UNIT_TIER_LABELS)], None)
    return summary.withColumn("executive_rag", label)


def executive_summary_ranked(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                             policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    return rank_units(executive_summary(r, as_of, policy)).select(*SUMMARY_COLUMNS)


def executive_summary_policy(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                             policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """The executive summary scored with the weights and thresholds of ``policy``."""
    return executive_summary(r, as_of, policy).select(
        "business_unit", "high_residual_risks", "failed_control_tests", "overdue_actions",
        "high_severity_incidents", "risk_exposure_score", "executive_rag")


def executive_summary_over_dates(r: Registers, dates: Sequence[dt.date],
                                 policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """The ranked executive summary at several as-of dates, computed in one pass.

    Only the overdue count depends on the date.  Each open traced action is
    put in the bucket of the first listed date it is overdue at (the number
    of dates on or before its due date); per unit, a running sum over buckets
    gives the overdue count at every date.  The registers are therefore read
    once, whatever the number of dates.
    """
    dates = sorted(set(dates))
    spine, figures, traced = unit_figures(r, policy)
    date_arr = F.array(*[date_lit(d) for d in dates])
    due = F.col("due_date")
    bucket = F.size(F.filter(date_arr, lambda d: d <= due))
    open_rows = traced.filter(is_open("status", P.CLOSED))
    opened = open_rows.groupBy("business_unit").agg(F.countDistinct("action_id").alias("open_actions"))
    per_bucket = (open_rows.filter(due.isNotNull()).groupBy("business_unit", bucket.alias("_bucket"))
                  .agg(F.count(F.lit(1)).alias("_n")))
    combined = attach_figures(spine, "business_unit", [*figures, opened], keep_null=["avg_residual_score"])
    dated = combined.select("*", F.posexplode(date_arr).alias("_bucket", "as_of"))
    with_counts = dated.join(per_bucket, ["business_unit", "_bucket"], "left")
    # Units are compared with plain equality, so a NULL unit never matches a bucket row.
    running = Window.partitionBy("business_unit").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    with_overdue = with_counts.withColumn(
        "overdue_actions", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(running).cast("long"))
    with_overdue = with_overdue.withColumn(
        "overdue_actions",
        F.when(F.col("business_unit").isNull(), F.lit(0).cast("long")).otherwise(F.col("overdue_actions")))
    summary = finish_summary(with_overdue, policy)
    return rank_units(summary, ["as_of"]).select("as_of", *SUMMARY_COLUMNS)


def rag_change_report(r: Registers, prev_as_of: dt.date, as_of: dt.date,
                      policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Exposure score and relative RAG at two dates per unit, flagging changed ratings."""
    both = executive_summary_over_dates(r, [prev_as_of, as_of], policy)
    pivot = both.groupBy("business_unit").agg(
        F.max(F.when(F.col("as_of") == date_lit(prev_as_of), F.col("risk_exposure_score"))).alias("prev_score"),
        F.max(F.when(F.col("as_of") == date_lit(as_of), F.col("risk_exposure_score"))).alias("curr_score"),
        F.max(F.when(F.col("as_of") == date_lit(prev_as_of), F.col("executive_rag"))).alias("prev_rag"),
        F.max(F.when(F.col("as_of") == date_lit(as_of), F.col("executive_rag"))).alias("curr_rag"),
    )
    return pivot.select(
        "business_unit", "prev_score", "curr_score",
        (F.col("curr_score") - F.col("prev_score")).alias("score_change"),
        "prev_rag", "curr_rag", (F.col("prev_rag") != F.col("curr_rag")).alias("rag_changed"))


# ---------------------------------------------------------------- case- and space-insensitive view

def _canonical(c: str, vocabulary: Sequence[str]) -> Column:
    """Folded value, spelled as the vocabulary spells it when it folds to a known term."""
    folded = fold_text(c)
    return first_match([(folded == term.lower(), term) for term in vocabulary], folded) \
        if vocabulary else folded


def fold_registers(r: Registers) -> Registers:
    """Registers with compared text values trimmed of spaces and lower-cased.

    Known vocabulary terms keep their canonical spelling so report rules can
    compare them as usual; units and ids stay in folded form.
    """
    severities = sorted(set(P.HIGH_INCIDENT_SEVERITIES) | set(P.ESCALATING_ACTION_SEVERITIES))
    sources = [P.SOURCE_RISK, P.SOURCE_CONTROL_TEST, P.SOURCE_INCIDENT]

    def fold(df: DataFrame, spec: dict[str, Sequence[str]]) -> DataFrame:
        return df.withColumns({c: _canonical(c, vocab) for c, vocab in spec.items()})

    return Registers(
        applications=fold(r.applications, {"application_id": (), "business_unit": ()}),
        risks=fold(r.risks, {"risk_id": (), "application_id": (), "risk_status": [P.CLOSED]}),
        controls=fold(r.controls, {"control_id": (), "risk_id": ()}),
        control_tests=fold(r.control_tests, {"control_id": (), "test_result": [
            P.RESULT_PASS, P.RESULT_FAIL, P.RESULT_PARTIAL]}),
        incidents=fold(r.incidents, {"incident_id": (), "application_id": (), "severity": severities}),
        issues_actions=fold(r.issues_actions, {
            "action_id": (), "linked_record_id": (), "status": [P.CLOSED], "severity": severities,
            "source_type": sources}),
    )


def executive_summary_folded(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                             policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """The executive summary with text matched regardless of case and surrounding spaces."""
    return executive_summary(fold_registers(r), as_of, policy, fallback_unit=P.FALLBACK_UNIT.lower())


def theme_unit_matrix(base: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Open-risk counts and mean residual score per (unit, theme) pair that occurs."""
    return open_risk_rollup(base, ["business_unit", "risk_category"], policy)
