"""Data-quality reports: whether the registers are reliable enough to report on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where, is_blank, row_fingerprint
from riskloom.operators.checks import value_profile
from riskloom.plans.actions import is_overdue, test_key
from riskloom.plans.risks import open_high_residual
from riskloom.sources.registers import Registers
from riskloom.sources.schemas import key_column, text_columns

# The five data-quality checks: (issue type, source table, severity, why it matters).
QUALITY_CHECKS = (
    ("Risks missing owner", "Risks", "High",
     "A risk without a named owner has nobody accountable for treating it."),
    ("Controls missing owner", "Controls", "High",
     "An unowned control is unlikely to be operated, evidenced or fixed when it fails."),
    ("Critical applications missing technology owner", "Applications", "High",
     "Critical systems need a technical owner to act on incidents and remediation."),
    ("High residual risks without linked controls", "Risks / Controls", "Critical",
     "High residual exposure with no mitigating control is the gap leadership most needs to see."),
    ("Overdue actions without owner", "Issues_Actions", "High",
     "Late remediation with no owner will not be chased and keeps risk exposure open."),
)


def _count_rows(df: DataFrame, issue: int, cond: Column) -> DataFrame:
    """A one-row count for one check (a global aggregate yields a row even on no input)."""
    issue_type, table, severity, why = QUALITY_CHECKS[issue]
    return df.agg(count_where(cond).alias("issue_count")).select(
        F.lit(issue_type).alias("issue_type"), F.lit(table).alias("source_table"), "issue_count",
        F.lit(severity).alias("severity"), F.lit(why).alias("why_it_matters"))


def data_quality_checks(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                        policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Five violation counts; each table is scanned once for its check."""
    # Open high risks need no application field, and application ids are unique,
    # so the risk register alone gives the same rows as the enriched risk base.
    cover = r.controls.select("risk_id").filter(F.col("risk_id").isNotNull())
    uncovered = r.risks.filter(open_high_residual(policy)).join(cover, "risk_id", "left_anti")
    parts = [
        _count_rows(r.risks, 0, is_blank("risk_owner")),
        _count_rows(r.controls, 1, is_blank("control_owner")),
        _count_rows(r.applications, 2, (F.col("criticality") == "Critical") & is_blank("technology_owner")),
        _count_rows(uncovered, 3, F.lit(True)),
        _count_rows(r.issues_actions, 4, is_overdue(as_of) & is_blank("action_owner")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def blank_value_profile(r: Registers) -> DataFrame:
    """NULL, empty and all-space counts for every text column of every register."""
    out = None
    for name, df in r.items():
        prof = value_profile(df, name, text_columns(name))
        out = prof if out is None else out.unionByName(prof)
    return out


def duplicate_key_report(r: Registers) -> DataFrame:
    """Repeated keys per register, telling exact re-deliveries from conflicting records.

    Records under one key conflict when their smallest and largest row
    fingerprints differ, so one aggregation per register is enough.
    """
    out = None
    for name, df in r.items():
        key = key_column(name)
        per_key = df.select(key, row_fingerprint(df.columns).alias("_fp")).groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"), F.min("_fp").alias("_least"), F.max("_fp").alias("_most"))
        summary = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            count_where(F.col("_rows") > 1).alias("repeated_keys"),
            count_where(F.col("_least") != F.col("_most")).alias("conflicting_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "total_rows",
                 "distinct_keys", "repeated_keys",
                 (F.col("total_rows") - F.col("distinct_keys")).alias("surplus_rows"), "conflicting_keys")
        out = summary if out is None else out.unionByName(summary)
    return out


def _total(cond: Column) -> Column:
    """Rows behind the counted references where ``cond`` holds."""
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")


def _link_counts(child: DataFrame, name: str, ref: str, target: DataFrame, key: Column | None = None) -> DataFrame:
    """child_rows, NULL references and references matching no target key, for one link.

    ``key`` turns a reference into the target's type; it is NULL where no target can match.
    """
    # Counting by key first leaves one row of a common reference, and at most two without a key, to join.
    keyed = child.groupBy((F.col(ref) if key is None else key).alias("_ref"), F.col(ref).isNull().alias("_empty")).agg(
        F.count(F.lit(1)).alias("_n"))
    targets = target.filter(F.col("_ref").isNotNull()).distinct()
    flagged = keyed.join(targets.withColumn("_hit", F.lit(True)), "_ref", "left")
    return flagged.agg(
        _total(F.lit(True)).alias("child_rows"),
        _total(F.col("_empty")).alias("null_refs"),
        _total(~F.col("_empty") & F.col("_hit").isNull()).alias("dangling_refs"),
    ).select(F.lit(name).alias("link_name"), "child_rows", "null_refs", "dangling_refs")


def referential_integrity_checks(r: Registers) -> DataFrame:
    """NULL and dangling reference counts for every link between the registers."""
    app_keys = r.applications.select(F.col("application_id").alias("_ref"))
    risk_keys = r.risks.select(F.col("risk_id").alias("_ref"))
    control_keys = r.controls.select(F.col("control_id").alias("_ref"))
    incident_keys = r.incidents.select(F.col("incident_id").alias("_ref"))
    acts = r.issues_actions
    st = F.col("source_type")
    parts = [
        _link_counts(r.risks, "risks.application_id", "application_id", app_keys),
        _link_counts(r.controls, "controls.risk_id", "risk_id", risk_keys),
        _link_counts(r.control_tests, "control_tests.control_id", "control_id", control_keys),
        _link_counts(r.incidents, "incidents.application_id", "application_id", app_keys),
        _link_counts(acts.filter(st == P.SOURCE_RISK), "issues_actions Risk", "linked_record_id", risk_keys),
        _link_counts(acts.filter(st == P.SOURCE_CONTROL_TEST), "issues_actions Control Test", "linked_record_id",
                     r.control_tests.select(F.col("test_id").alias("_ref")), test_key(F.col("linked_record_id"))),
        _link_counts(acts.filter(st == P.SOURCE_INCIDENT), "issues_actions Incident PIR",
                     "linked_record_id", incident_keys),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_link_report(r: Registers) -> DataFrame:
    """Per source type: actions, NULL links, links that reach their first target, and the rest."""
    keys = ["source_type", "linked_record_id"]

    def targets(source_type: str, records: DataFrame, key: str) -> DataFrame:
        return records.select(F.lit(source_type).alias(keys[0]), F.col(key).cast("string").alias(keys[1])).distinct()

    reachable = (targets(P.SOURCE_RISK, r.risks, "risk_id")
                 .unionByName(targets(P.SOURCE_CONTROL_TEST, r.control_tests, "test_id"))
                 .unionByName(targets(P.SOURCE_INCIDENT, r.incidents, "incident_id")))
    # Type and link together are the key: types without a target are spread by their links.
    links = r.issues_actions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = links.join(reachable.withColumn("_hit", F.lit(True)), keys, "left")
    out = flagged.groupBy("source_type").agg(
        _total(F.lit(True)).alias("actions"),
        _total(F.col("linked_record_id").isNull()).alias("null_links"),
        _total(F.col("_hit")).alias("linked"))
    return out.select("source_type", "actions", "null_links", "linked",
                      (F.col("actions") - F.col("null_links") - F.col("linked")).alias("unlinked"))
