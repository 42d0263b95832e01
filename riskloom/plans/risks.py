"""Risk-level reports: the enriched risk base and the lists derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import date_lit, days_between, first_match, is_open, score_band

APPLICATION_FIELDS = ["application_name", "business_unit", "criticality", "business_owner",
                      "technology_owner", "data_sensitivity"]

RISK_BASE_COLUMNS = [
    "risk_id", "application_id", "application_name", "business_unit", "criticality",
    "business_owner", "technology_owner", "data_sensitivity", "risk_category", "risk_title",
    "risk_owner", "inherent_score", "residual_score", "risk_status", "identified_date",
    "target_treatment_date", "residual_rating", "inherent_rating", "risk_age_days",
    "treatment_status",
]


def rating(score: str):
    return score_band(score, P.RATING_BANDS, P.RATING_DEFAULT)


def treatment_overdue(as_of: dt.date):
    """Open (exact status) and target date strictly before ``as_of``."""
    return (F.col("target_treatment_date") < date_lit(as_of)) & is_open("risk_status", P.CLOSED)


def with_business_unit(df: DataFrame, applications: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Attach application fields by exact ``application_id``; unmatched rows keep NULLs.

    ``application_id`` is unique in the application register, so the join
    never multiplies rows.
    """
    fields = fields or ["business_unit"]
    apps = applications.select("application_id", *fields)
    return df.join(apps, on="application_id", how="left")


def risk_base(risks: DataFrame, applications: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """One row per risk row with its application's fields, ratings, age and treatment status."""
    enriched = with_business_unit(risks, applications, APPLICATION_FIELDS)
    out = enriched.select(
        *[c for c in RISK_BASE_COLUMNS[:16]],
        rating("residual_score").alias("residual_rating"),
        rating("inherent_score").alias("inherent_rating"),
        days_between("identified_date", date_lit(as_of)).alias("risk_age_days"),
        F.when(treatment_overdue(as_of), P.TREATMENT_OVERDUE).otherwise(P.TREATMENT_ON_TRACK)
        .alias("treatment_status"),
    )
    return out


def risk_base_of(r, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """The registers' shared risk base, or a fresh one for ``as_of``."""
    return r.risk_base if r.risk_base is not None else risk_base(r.risks, r.applications, as_of)


def open_high_residual(policy: P.Policy = P.DEFAULT_POLICY):
    return (F.col("residual_score") >= policy.high_residual) & is_open("risk_status", P.CLOSED)


def high_residual_risks(base: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Open risks with a residual score at or above the high cut-off, with a management action."""
    action = first_match(
        [(F.col("residual_score") >= cut, label) for cut, label in P.MANAGEMENT_ACTIONS],
        P.MANAGEMENT_ACTION_DEFAULT,
    )
    return base.filter(open_high_residual(policy)).select(
        "risk_id", "application_id", "application_name", "business_unit", "criticality",
        "data_sensitivity", "risk_category", "risk_title", "risk_owner", "inherent_score",
        "inherent_rating", "residual_score", "residual_rating", "risk_status", "treatment_status",
        "target_treatment_date", action.alias("recommended_management_action"),
    )


def treatment_overdue_risks(base: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Open risks whose treatment target date has passed, with days past target."""
    return base.filter(F.col("treatment_status") == P.TREATMENT_OVERDUE).select(
        "risk_id", "business_unit", "risk_category", "risk_owner", "residual_score",
        "residual_rating", "risk_status", "target_treatment_date",
        days_between("target_treatment_date", date_lit(as_of)).alias("days_past_target"),
    )


def uncovered_risks(base: DataFrame, controls: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Open high residual risks whose id no control row links to (any control status counts)."""
    cover = controls.select("risk_id").filter(F.col("risk_id").isNotNull())
    return base.filter(open_high_residual(policy)).join(cover, "risk_id", "left_anti").select(
        "risk_id", "application_id", "business_unit", "risk_category", "risk_title",
        "risk_owner", "residual_score", "risk_status",
    )


def rating_matrix(risks: DataFrame) -> DataFrame:
    """Open risks per (inherent rating, residual rating) pair that occurs."""
    return (risks.filter(is_open("risk_status", P.CLOSED))
            .groupBy(rating("inherent_score").alias("inherent_rating"),
                     rating("residual_score").alias("residual_rating"))
            .agg(F.count(F.lit(1)).alias("open_risks")))


def score_consistency_checks(risks: DataFrame, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Five counts of risk rows whose scores or dates contradict each other."""
    from riskloom.operators.checks import rule_counts

    inh, res = F.col("inherent_score"), F.col("residual_score")

    def out_of_range(c):
        return c.isNotNull() & ((c < 1) | (c > 25))

    rules = [
        ("residual above inherent", inh.isNotNull() & res.isNotNull() & (res > inh)),
        ("score out of range", out_of_range(inh) | out_of_range(res)),
        ("missing score", inh.isNull() | res.isNull()),
        ("target before identified", F.col("target_treatment_date") < F.col("identified_date")),
        ("identified after as_of", F.col("identified_date") > date_lit(as_of)),
    ]
    return rule_counts(risks, rules, "rule", "violations")
