"""Control testing: per-control test summaries and effectiveness verdicts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import (count_where, date_lit, days_between, first_match, rounded_ratio_2dp,
                                        row_fingerprint, sql_name)

TEST_COUNT_COLUMNS = ["total_tests", "passed_tests", "failed_tests", "partial_tests", "failed_samples"]

CONTROL_EFFECTIVENESS_COLUMNS = [
    "control_id", "risk_id", "risk_title", "risk_category", "application_name", "business_unit",
    "criticality", "control_name", "control_type", "frequency", "control_owner", "control_status",
    "key_control", "total_tests", "passed_tests", "failed_tests", "partial_tests", "failed_samples",
    "latest_test_date", "pass_rate_pct", "control_effectiveness",
]


def result_counts(result: str = "test_result") -> list[Column]:
    """Total, pass, fail and partial counts; other results count only in the total."""
    r = F.col(result)
    return [
        F.count(F.lit(1)).alias("total_tests"),
        count_where(r == P.RESULT_PASS).alias("passed_tests"),
        count_where(r == P.RESULT_FAIL).alias("failed_tests"),
        count_where(r == P.RESULT_PARTIAL).alias("partial_tests"),
    ]


def test_summary(control_tests: DataFrame) -> DataFrame:
    """Test counts, failed samples and latest test date per control id of the feed.

    Spark aggregates partially inside each task before the shuffle, so a
    control that holds a large share of the feed costs one partial row per
    task rather than a hot partition.
    """
    return control_tests.groupBy("control_id").agg(
        *result_counts(),
        F.sum(F.coalesce(F.col("failed_samples"), F.lit(0))).cast("long").alias("failed_samples"),
        F.max("test_date").alias("latest_test_date"),
    ).select("control_id", *TEST_COUNT_COLUMNS, "latest_test_date")


def summary_of(r) -> DataFrame:
    """The registers' shared test summary, or a fresh aggregate of the test feed."""
    return r.control_summary if r.control_summary is not None else test_summary(r.control_tests)


def pass_rate(passed: str = "passed_tests", total: str = "total_tests") -> Column:
    """100 * passed / total, rounded half up to two decimals; NULL when untested."""
    return rounded_ratio_2dp(F.col(passed), F.col(total), scale=100)


def verdict(policy: P.Policy = P.DEFAULT_POLICY) -> Column:
    """Effectiveness verdict from test counts and the rounded pass rate."""
    total, failed, partial = F.col("total_tests"), F.col("failed_tests"), F.col("partial_tests")
    return first_match([
        (total == 0, P.NOT_TESTED),
        (failed >= policy.ineffective_failures, P.INEFFECTIVE),
        ((failed == 1) | (partial >= policy.attention_partials), P.NEEDS_ATTENTION),
        (F.col("pass_rate_pct") >= policy.effective_pass_rate, P.EFFECTIVE),
    ], P.NEEDS_ATTENTION)


def score_controls(controls: DataFrame, summary: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Attach a test summary to control rows; untested controls get zero counts."""
    joined = controls.join(summary, on="control_id", how="left")
    filled = joined.selectExpr(
        *[sql_name(c) for c in controls.columns],
        *[f"CAST(coalesce({sql_name(c)}, 0) AS BIGINT) AS {sql_name(c)}" for c in TEST_COUNT_COLUMNS],
        "latest_test_date",
    )
    rated = filled.withColumn("pass_rate_pct", pass_rate())
    return rated.withColumn("control_effectiveness", verdict(policy))


def control_effectiveness(controls: DataFrame, control_tests: DataFrame, base: DataFrame,
                          policy: P.Policy = P.DEFAULT_POLICY, summary: DataFrame | None = None) -> DataFrame:
    """One row per control row and matching risk row, with test counts, pass rate and verdict.

    The test feed is aggregated to one row per control before any join, so
    tests never fan out against repeated control or risk rows.
    """
    summary = test_summary(control_tests) if summary is None else summary
    scored = score_controls(controls, summary, policy)
    risk_fields = base.select("risk_id", "risk_title", "risk_category", "application_name",
                              "business_unit", "criticality")
    return scored.join(risk_fields, on="risk_id", how="left").select(*CONTROL_EFFECTIVENESS_COLUMNS)


def control_effectiveness_distinct_tests(controls: DataFrame, control_tests: DataFrame, base: DataFrame,
                                         policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Control effectiveness with test rows delivered twice (equal in every column) counted once.

    Copies are found by a fingerprint of the whole row, and only the columns
    the summary needs travel with it, so long notes are never shuffled.
    """
    needed = ["test_id", "control_id", "test_result", "failed_samples", "test_date"]
    distinct = (control_tests.select(*needed, row_fingerprint(control_tests.columns).alias("_fp"))
                .dropDuplicates(["test_id", "_fp"]).drop("_fp"))
    return control_effectiveness(controls, distinct, base, policy)


def control_effectiveness_by_quarter(control_tests: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """Test counts and verdict per control and calendar quarter of testing."""
    quarterly = control_tests.groupBy(
        "control_id", F.trunc("test_date", "quarter").alias("quarter_start")
    ).agg(*result_counts())
    rated = quarterly.withColumn("pass_rate_pct", pass_rate())
    return rated.withColumn("control_effectiveness", verdict(policy)).select(
        "control_id", "quarter_start", "total_tests", "passed_tests", "failed_tests",
        "partial_tests", "pass_rate_pct", "control_effectiveness")


def monthly_test_results(control_tests: DataFrame) -> DataFrame:
    """Tests run, results and pass rate per calendar month of testing."""
    r = F.col("test_result")
    monthly = control_tests.groupBy(F.trunc("test_date", "month").alias("test_month")).agg(
        F.count(F.lit(1)).alias("tests"),
        count_where(r == P.RESULT_PASS).alias("passed"),
        count_where(r == P.RESULT_FAIL).alias("failed"),
        count_where(r == P.RESULT_PARTIAL).alias("partial"),
        F.countDistinct("control_id").alias("distinct_controls"),
    )
    return monthly.select(
        "test_month", "tests", "passed", "failed", "partial",
        (F.col("tests") - F.col("passed") - F.col("failed") - F.col("partial")).alias("other_results"),
        "distinct_controls",
        rounded_ratio_2dp(F.col("passed"), F.col("tests"), scale=100).alias("pass_rate_pct"),
    )


def effectiveness_by_unit(effectiveness: DataFrame) -> DataFrame:
    """Controls per business unit and verdict, with key and untested key controls."""
    key = F.col("key_control") == "Y"
    return effectiveness.groupBy("business_unit", "control_effectiveness").agg(
        F.count(F.lit(1)).alias("controls"),
        count_where(key).alias("key_controls"),
        count_where(key & (F.col("control_effectiveness") == P.NOT_TESTED)).alias("untested_key_controls"),
    )


def test_lineage(control_tests: DataFrame, controls: DataFrame, base: DataFrame) -> DataFrame:
    """Every test row placed in its control, risk, theme, application and unit (left matches).

    The feed is the largest table and can hold one very hot control, and its
    rows without a control id all hash to one partition; AQE's skew-join
    handling splits such oversized partitions of the left side at run time,
    so the feed is read once and never salted by hand.
    """
    ctl = controls.select("control_id", "control_name", "control_status", "risk_id")
    risk = base.select("risk_id", "risk_category", "application_id", "application_name", "business_unit")
    tests = control_tests.select("test_id", "control_id", "test_result", "test_date")
    return (tests.join(ctl, "control_id", "left").join(risk, "risk_id", "left")
            .select("test_id", "control_id", "test_result", "test_date", "control_name",
                    "control_status", "risk_id", "risk_category", "application_id",
                    "application_name", "business_unit"))


def control_testing_currency(controls: DataFrame, summary: DataFrame, base: DataFrame,
                             as_of: dt.date) -> DataFrame:
    """Whether each control's latest test is recent enough for its stated frequency.

    One row per control row and matching risk row (as in control
    effectiveness).  ``allowed_days`` is the longest gap its frequency
    allows; ``testing_status`` is 'Never tested', 'Late' (more days since
    the latest test than allowed), 'Current', or 'No interval' for
    continuous or unknown frequencies that have been tested.
    """
    freq = F.col("frequency")
    allowed = first_match([(freq == f, F.lit(d).cast("long")) for f, d in P.TEST_INTERVAL_DAYS], None)
    latest = summary.select("control_id", "latest_test_date")
    risk_fields = base.select("risk_id", "risk_category", "business_unit")
    rows = (controls.select("control_id", "risk_id", "control_name", "frequency", "key_control", "control_owner")
            .join(latest, "control_id", "left").join(risk_fields, "risk_id", "left")
            .withColumn("days_since_test", days_between("latest_test_date", date_lit(as_of)))
            .withColumn("allowed_days", allowed))
    status = first_match([
        (F.col("latest_test_date").isNull(), "Never tested"),
        (F.col("allowed_days").isNull(), "No interval"),
        (F.col("days_since_test") > F.col("allowed_days"), "Late"),
    ], "Current")
    return rows.select("control_id", "risk_id", "control_name", "frequency", "key_control", "control_owner",
                       "risk_category", "business_unit", "latest_test_date", "days_since_test", "allowed_days",
                       status.alias("testing_status"))


def key_control_coverage(base: DataFrame, effectiveness: DataFrame, policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    """For each open high residual risk, whether an effective key control mitigates it.

    One row per open risk-base row with residual score at or above the high
    cut-off.  Controls are counted once per control id among the control
    rows linked to the risk.  ``coverage_status`` is 'No controls', 'No key
    control' (key_control exactly 'Y'), 'No effective key control' or
    'Covered'.
    """
    ctl = effectiveness.select("control_id", "risk_id", "key_control", "control_effectiveness")
    key = F.col("key_control") == "Y"
    per_risk = ctl.groupBy("risk_id").agg(
        F.countDistinct("control_id").alias("controls"),
        F.countDistinct(F.when(key, F.col("control_id"))).alias("key_controls"),
        F.countDistinct(F.when(key & (F.col("control_effectiveness") == P.EFFECTIVE), F.col("control_id")))
        .alias("effective_key_controls"))
    high = base.filter((F.col("residual_score") >= policy.high_residual) & (F.col("risk_status") != P.CLOSED))
    rows = high.select("risk_id", "business_unit", "risk_category", "risk_owner", "residual_score",
                       "residual_rating").join(per_risk, "risk_id", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("controls", "key_controls",
                                                                        "effective_key_controls")}
    status = first_match([
        (counts["controls"] == 0, "No controls"),
        (counts["key_controls"] == 0, "No key control"),
        (counts["effective_key_controls"] == 0, "No effective key control"),
    ], "Covered")
    return rows.select("risk_id", "business_unit", "risk_category", "risk_owner", "residual_score",
                       "residual_rating", *[v.alias(k) for k, v in counts.items()],
                       status.alias("coverage_status"))
