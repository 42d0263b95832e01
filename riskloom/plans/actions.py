"""Remediation actions: overdue ageing and tracing each action to its owner unit."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import date_lit, days_between, first_match, is_open

OVERDUE_COLUMNS = ["action_id", "source_type", "linked_record_id", "action_title", "action_owner",
                   "due_date", "status", "severity", "days_overdue", "ageing_band",
                   "ageing_band_sort", "action_priority"]

LINEAGE_COLUMNS = ["action_id", "source_type", "linked_record_id", "status", "due_date",
                   "action_owner", "severity", "business_unit", "application_name"]


def is_overdue(as_of: dt.date) -> Column:
    """Open by exact status and due strictly before ``as_of``; NULL status or date is not overdue."""
    return is_open("status", P.CLOSED) & (F.col("due_date") < date_lit(as_of))


def ageing_band(days: Column) -> tuple[Column, Column]:
    label = first_match([(days >= lo, band) for lo, band, _ in P.AGEING_BANDS], P.AGEING_DEFAULT[0])
    sort = first_match([(days >= lo, F.lit(k).cast("long")) for lo, _, k in P.AGEING_BANDS],
                       P.AGEING_DEFAULT[1]).cast("long")
    return label, sort


def action_priority(days: Column, severity: Column, policy: P.Policy = P.DEFAULT_POLICY) -> Column:
    return first_match([
        (severity.isin(*P.ESCALATING_ACTION_SEVERITIES) & (days >= policy.escalate_days), P.ESCALATE),
        (days >= policy.attention_days, P.MANAGEMENT_ATTENTION),
    ], P.MONITOR)


def overdue_actions(actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF,
                    policy: P.Policy = P.DEFAULT_POLICY, keep: Sequence[str] = ()) -> DataFrame:
    """Open actions past due at ``as_of`` with days overdue, ageing band and priority, and the columns in ``keep``."""
    overdue = actions.filter(is_overdue(as_of)).withColumn(
        "days_overdue", days_between("due_date", date_lit(as_of)))
    days = F.col("days_overdue")
    band, sort = ageing_band(days)
    return overdue.select(
        *OVERDUE_COLUMNS[:8], "days_overdue", band.alias("ageing_band"), sort.alias("ageing_band_sort"),
        action_priority(days, F.col("severity"), policy).alias("action_priority"), *keep,
    )


def test_key(linked: Column) -> Column:
    """The test number a link names, when the link is exactly a test id in decimal digits.

    Comparing numbers instead of text keeps the join key a BIGINT; the round
    trip through text rejects links with spaces, signs or leading zeros that
    the text comparison would also reject.
    """
    as_number = linked.try_cast("bigint")
    return F.when(as_number.cast("string") == linked, as_number)


def trace_actions(actions: DataFrame, base: DataFrame, controls: DataFrame, control_tests: DataFrame,
                  incidents: DataFrame, applications: DataFrame, by_control: bool = False) -> DataFrame:
    """Attach the business unit and application that own each action's source record.

    Each source type follows its own route of left joins, and the routes are
    unioned: Risk -> risk; Control Test -> test -> control -> risk;
    Incident PIR -> incident -> application.  One row per action and matched
    combination along its route, at least one per action.  Each of the two
    columns falls back on its own when the route does not reach it.

    Some Control Test actions name the control instead of the test.  With
    ``by_control`` those whose link is no test id follow control -> risk.
    """
    st = F.col("source_type")
    link = F.col("linked_record_id")
    keep = [c for c in actions.columns]

    # Routes that end at a risk are resolved to its id first and look the risk up together.
    to_risk = actions.filter(st == P.SOURCE_RISK).select(*keep, link.alias("risk_id"))

    # Links that are no test number can't match and stay out of the joins.
    test_actions = actions.filter(st == P.SOURCE_CONTROL_TEST).withColumn("_test_key", test_key(link))
    ct_actions = test_actions.filter(F.col("_test_key").isNotNull())
    no_test = test_actions.filter(F.col("_test_key").isNull())
    wanted = ct_actions.select("_test_key").distinct()
    tests = (control_tests.select(F.col("test_id").alias("_test_key"), "control_id")
             .join(wanted, "_test_key", "left_semi"))
    ctl = controls.select("control_id", "risk_id")
    if by_control:
        known = tests.select("_test_key").distinct()
        no_test = no_test.unionByName(ct_actions.join(known, "_test_key", "left_anti"))
        ct_actions = ct_actions.join(known, "_test_key", "left_semi")
    placed = tests.join(ctl, "control_id", "left")
    to_risk = to_risk.unionByName(ct_actions.join(placed, "_test_key", "left").select(*keep, "risk_id"))

    inc = incidents.select(F.col("incident_id").alias("_inc_key"), "application_id")
    app = applications.select("application_id", "business_unit", "application_name")
    by_incident = (actions.filter(st == P.SOURCE_INCIDENT).withColumn("_inc_key", link)
                   .join(inc, "_inc_key", "left").join(app, "application_id", "left")
                   .select(*keep, "business_unit", "application_name"))

    routed = (P.SOURCE_RISK, P.SOURCE_CONTROL_TEST, P.SOURCE_INCIDENT)
    other = actions.filter(~st.isin(*routed) | st.isNull())
    if by_control:
        to_risk = to_risk.unionByName(no_test.withColumn("control_id", link).join(ctl, "control_id", "left").select(*keep, "risk_id"))
    else:
        other = other.unionByName(no_test.drop("_test_key"))
    by_risk = (to_risk.join(base.select("risk_id", "business_unit", "application_name"), "risk_id", "left")
               .select(*keep, "business_unit", "application_name"))
    traced = by_risk.unionByName(by_incident).unionByName(other.select(
        *keep, F.lit(None).cast("string").alias("business_unit"),
        F.lit(None).cast("string").alias("application_name")))
    return traced.withColumns({
        "business_unit": F.coalesce(F.col("business_unit"), F.lit(P.FALLBACK_UNIT)),
        "application_name": F.coalesce(F.col("application_name"), F.lit(P.FALLBACK_APPLICATION)),
    })


def action_lineage(actions: DataFrame, base: DataFrame, controls: DataFrame, control_tests: DataFrame,
                   incidents: DataFrame, applications: DataFrame, by_control: bool = False) -> DataFrame:
    """Every action with the business unit and application of its source record."""
    slim = actions.select(*LINEAGE_COLUMNS[:7])
    return trace_actions(slim, base, controls, control_tests, incidents, applications, by_control).select(*LINEAGE_COLUMNS)


def risk_linked_actions(actions: DataFrame, base: DataFrame) -> DataFrame:
    """Actions raised against risks paired with every risk row they name (exact ids)."""
    risk = base.select(F.col("risk_id").alias("linked_record_id"), "risk_category", "business_unit",
                       "residual_score", "risk_status")
    return (actions.filter(F.col("source_type") == P.SOURCE_RISK)
            .select("action_id", "linked_record_id", "status", "due_date", "severity", "action_owner")
            .join(risk, "linked_record_id", "inner")
            .select("action_id", "linked_record_id", "status", "due_date", "severity", "action_owner",
                    "risk_category", "business_unit", "residual_score", "risk_status"))


def action_status_mismatch(actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Actions whose status label disagrees with their due date at ``as_of``."""
    status, due = F.col("status"), F.col("due_date")
    mismatch = first_match([
        ((status == "Overdue") & (due.isNull() | (due >= date_lit(as_of))), "labelled overdue, not past due"),
        (status.isin("Open", "In progress") & (due < date_lit(as_of)), "past due, not labelled overdue"),
    ], None)
    return (actions.select("action_id", "status", "due_date", "action_owner", mismatch.alias("mismatch"))
            .filter(F.col("mismatch").isNotNull()))


def ageing_band_summary(overdue: DataFrame) -> DataFrame:
    """Overdue actions per ageing band and severity, with escalations and the oldest age."""
    return overdue.groupBy("ageing_band", "ageing_band_sort", "severity").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("action_priority") == P.ESCALATE).cast("long").alias("escalations"),
        F.max("days_overdue").alias("oldest_days"),
    ).select("ageing_band", "ageing_band_sort", "severity", "actions", "escalations", "oldest_days")


def remediation_by_due_month(actions: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Per calendar month of due date: actions, closed, open, overdue at ``as_of``, share closed.

    Shows whether remediation keeps pace with what falls due.  Status is
    compared exactly, so a NULL status is neither open nor closed; actions
    without a due date form their own (NULL) month.
    """
    from riskloom.functions.columns import count_where, rounded_ratio_2dp

    status = F.col("status")
    monthly = actions.groupBy(F.trunc("due_date", "month").alias("due_month")).agg(
        F.count(F.lit(1)).alias("actions"),
        count_where(status == P.CLOSED).alias("closed"),
        count_where(is_open("status", P.CLOSED)).alias("open"),
        count_where(is_overdue(as_of)).alias("overdue"))
    return monthly.withColumn("closed_pct", rounded_ratio_2dp(F.col("closed"), F.col("actions"), scale=100))
