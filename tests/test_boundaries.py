"""Rule boundaries on rows built here: cut-offs, verdicts, ageing, lineage and empty input."""

from builders import AS_OF, day, frame, registers
from pyspark.sql import functions as F

from riskloom.plans import actions as A
from riskloom.plans import controls as C
from riskloom.plans import quality as Q
from riskloom.plans import risks as R
from riskloom.plans import scorecards as S
from riskloom.plans import worklist as W


def test_ratings_at_each_cutoff(spark):
    scores = [None, 7, 8, 14, 15, 19, 20]
    risks = frame(spark, "risks", [{"risk_id": f"R{i}", "residual_score": s, "inherent_score": s,
                                    "identified_date": day(-5)} for i, s in enumerate(scores)])
    base = R.risk_base(risks, frame(spark, "applications", []), AS_OF)
    got = {r.risk_id: (r.residual_rating, r.inherent_rating, r.risk_age_days) for r in base.collect()}
    expected = ["Low", "Low", "Medium", "Medium", "High", "High", "Critical"]
    assert [got[f"R{i}"][0] for i in range(7)] == expected
    assert [got[f"R{i}"][1] for i in range(7)] == expected
    assert all(v[2] == 5 for v in got.values())


def test_treatment_status_and_age(spark):
    rows = [
        {"risk_id": "late", "risk_status": "Open", "target_treatment_date": day(-1), "identified_date": day(3)},
        {"risk_id": "today", "risk_status": "Open", "target_treatment_date": day(0), "identified_date": day(0)},
        {"risk_id": "closed", "risk_status": "Closed", "target_treatment_date": day(-9), "identified_date": day(0)},
        {"risk_id": "nullstatus", "risk_status": None, "target_treatment_date": day(-9), "identified_date": day(0)},
        {"risk_id": "variant", "risk_status": "closed", "target_treatment_date": day(-9), "identified_date": day(0)},
    ]
    base = R.risk_base(frame(spark, "risks", rows), frame(spark, "applications", []), AS_OF)
    got = {r.risk_id: (r.treatment_status, r.risk_age_days) for r in base.collect()}
    assert got["late"] == ("Treatment Overdue", -3)
    assert got["today"][0] == "On Track / Closed"
    assert got["closed"][0] == "On Track / Closed"
    assert got["nullstatus"][0] == "On Track / Closed"
    assert got["variant"][0] == "Treatment Overdue"


def _verdict(spark, results):
    tests = frame(spark, "control_tests", [
        {"test_id": i, "control_id": "C1", "test_result": r, "test_date": day(-1)} for i, r in enumerate(results)])
    controls = frame(spark, "controls", [{"control_id": "C1", "risk_id": "R1", "control_name": "n"}])
    base = R.risk_base(frame(spark, "risks", []), frame(spark, "applications", []), AS_OF)
    row = C.control_effectiveness(controls, tests, base).first()
    return (float(row.pass_rate_pct) if row.pass_rate_pct is not None else None), row.control_effectiveness


def test_verdict_rules(spark):
    assert _verdict(spark, []) == (None, "Not Tested")
    assert _verdict(spark, ["Pass"] * 98 + ["Fail"] * 2) == (98.0, "Ineffective")
    assert _verdict(spark, ["Pass"] * 9 + ["Fail"]) == (90.0, "Needs Attention")
    assert _verdict(spark, ["Pass"] * 18 + ["Partial"] * 2) == (90.0, "Needs Attention")
    assert _verdict(spark, ["Pass"] * 9 + ["Partial"]) == (90.0, "Effective")
    assert _verdict(spark, ["Pass"] * 8 + ["Partial"]) == (88.89, "Needs Attention")
    assert _verdict(spark, ["Pass"] + [None] * 31) == (3.13, "Needs Attention")
    # 17999 / 20000 = 89.995 rounds half up to 90.00, so the control is effective.
    assert _verdict(spark, ["Pass"] * 17999 + [None] * 2001) == (90.0, "Effective")
    # Case variants and other results count only in the total.
    assert _verdict(spark, ["Pass"] * 9 + ["FAIL", "pass "]) == (81.82, "Needs Attention")


def test_ageing_bands_and_priority(spark):
    days = [1, 29, 30, 59, 60, 89, 90]
    rows = [{"action_id": f"A{d}", "status": "Open", "due_date": day(-d), "severity": "High"} for d in days]
    rows += [
        {"action_id": "due_today", "status": "Open", "due_date": day(0), "severity": "High"},
        {"action_id": "no_due", "status": "Open", "due_date": None, "severity": "High"},
        {"action_id": "no_status", "status": None, "due_date": day(-10), "severity": "High"},
        {"action_id": "closed", "status": "Closed", "due_date": day(-10), "severity": "High"},
        {"action_id": "low90", "status": "Overdue", "due_date": day(-90), "severity": "Low"},
        {"action_id": "major90", "status": "closed", "due_date": day(-90), "severity": "Major"},
    ]
    out = {r.action_id: r for r in A.overdue_actions(frame(spark, "issues_actions", rows), AS_OF).collect()}
    assert [out[f"A{d}"].ageing_band_sort for d in days] == [4, 4, 3, 3, 2, 2, 1]
    assert [out[f"A{d}"].ageing_band for d in days] == [
        "1-29 days", "1-29 days", "30-59 days", "30-59 days", "60-89 days", "60-89 days", "90+ days"]
    assert out["A29"].action_priority == "Monitor"
    assert out["A59"].action_priority == "Management attention"
    assert out["A60"].action_priority == "Escalate"
    assert out["low90"].action_priority == "Management attention"
    assert out["major90"].action_priority == "Management attention"
    assert not {"due_today", "no_due", "no_status", "closed"} & set(out)


def test_band_defaults_directly(spark):
    df = spark.createDataFrame([(0,), (-4,)], "d long")
    label, sort = A.ageing_band(F.col("d"))
    assert {tuple(r) for r in df.select(label, sort).collect()} == {("Not overdue", 5)}


def test_fixed_rag_thresholds(spark):
    from riskloom.policy import DEFAULT_POLICY

    df = spark.createDataFrame([(34,), (35,), (54,), (55,)], "s long")
    got = [r[0] for r in df.orderBy("s").select(S.fixed_rag(F.col("s"), DEFAULT_POLICY)).collect()]
    assert got == ["Green", "Amber", "Amber", "Red"]


def test_tiers_split_like_ntile(spark):
    from riskloom.operators.ranking import tiers

    df = spark.createDataFrame([(i,) for i in range(10)], "s long")
    got = tiers(df, [F.col("s").desc()], ["a", "b", "c"], "t").groupBy("t").count().collect()
    assert {r.t: r["count"] for r in got} == {"a": 4, "b": 3, "c": 3}
    two = tiers(df.limit(2), [F.col("s").desc()], ["a", "b", "c"], "t").select("t").collect()
    assert sorted(r.t for r in two) == ["a", "b"]


def test_blank_values(spark):
    from riskloom.functions.columns import is_blank

    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), (" x ",)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, False, False]


def test_lineage_routes_and_fallbacks(spark):
    regs = registers(
        spark,
        applications=[{"application_id": "APP1", "application_name": "Ledger", "business_unit": "Retail"}],
        risks=[{"risk_id": "R1", "application_id": "APP1"}, {"risk_id": "R2", "application_id": None}],
        controls=[{"control_id": "C1", "risk_id": "R1"}],
        control_tests=[{"test_id": 7, "control_id": "C1"}, {"test_id": 7, "control_id": "C1"}],
        incidents=[{"incident_id": "I1", "application_id": "APP1"}],
        issues_actions=[
            {"action_id": "risk", "source_type": "Risk", "linked_record_id": "R1"},
            {"action_id": "orphan_risk", "source_type": "Risk", "linked_record_id": "R2"},
            {"action_id": "test", "source_type": "Control Test", "linked_record_id": "7"},
            {"action_id": "test_padded", "source_type": "Control Test", "linked_record_id": "007"},
            {"action_id": "test_by_control", "source_type": "Control Test", "linked_record_id": "C1"},
            {"action_id": "incident", "source_type": "Incident PIR", "linked_record_id": "I1"},
            {"action_id": "spaced", "source_type": "Incident PIR", "linked_record_id": " I1"},
            {"action_id": "audit", "source_type": "Audit Finding", "linked_record_id": "I1"},
            {"action_id": "untyped", "source_type": None, "linked_record_id": "R1"},
            {"action_id": "lower", "source_type": "risk", "linked_record_id": "R1"},
        ])
    base = R.risk_base(regs.risks, regs.applications)
    rows = A.action_lineage(regs.issues_actions, base, regs.controls, regs.control_tests, regs.incidents,
                            regs.applications).collect()
    got = {}
    for r in rows:
        got.setdefault(r.action_id, []).append((r.business_unit, r.application_name))
    fallback = ("Enterprise / Audit", "Not application-specific")
    assert got["risk"] == [("Retail", "Ledger")]
    assert got["test"] == [("Retail", "Ledger")] * 2  # the test row is repeated, so is the match
    assert got["incident"] == [("Retail", "Ledger")]
    for name in ["orphan_risk", "test_padded", "test_by_control", "spaced", "audit", "untyped", "lower"]:
        assert got[name] == [fallback], name


def test_orphan_risk_and_closed_theme(spark):
    regs = registers(
        spark,
        applications=[{"application_id": "APP1", "business_unit": "Retail"}],
        risks=[
            {"risk_id": "R1", "application_id": "APPX", "risk_category": "Orphans", "risk_status": "Open",
             "residual_score": 16},
            {"risk_id": "R2", "application_id": "APP1", "risk_category": "Shut", "risk_status": "Closed",
             "residual_score": 16},
        ])
    themes = {r.risk_category for r in S.risk_themes(regs, AS_OF).collect()}
    assert themes == {"Orphans"}
    units = {r.business_unit: r.high_residual_risks for r in S.executive_summary(regs, AS_OF).collect()}
    assert units == {"Retail": 0, "Enterprise / Audit": 0}


def test_retired_control_still_covers(spark):
    regs = registers(
        spark,
        risks=[{"risk_id": "R1", "risk_status": "Open", "residual_score": 20, "risk_owner": "A"},
               {"risk_id": "R2", "risk_status": "Open", "residual_score": 20, "risk_owner": "A"}],
        controls=[{"control_id": "C1", "risk_id": "R1", "control_status": "Retired", "control_owner": "B"}])
    checks = {r.issue_type: r.issue_count for r in Q.data_quality_checks(regs, AS_OF).collect()}
    assert checks["High residual risks without linked controls"] == 1


def test_empty_registers(spark):
    regs = registers(spark)
    checks = Q.data_quality_checks(regs, AS_OF).collect()
    assert len(checks) == 5 and all(r.issue_count == 0 for r in checks)
    assert all(r.why_it_matters for r in checks)
    fixed = S.executive_summary(regs, AS_OF).collect()
    ranked = S.executive_summary_ranked(regs, AS_OF).collect()
    assert [(r.business_unit, r.risk_exposure_score, r.executive_rag) for r in fixed] == [
        ("Enterprise / Audit", 0, "Green")]
    assert [r.executive_rag for r in ranked] == ["Red"]
    assert W.attention_items(regs, AS_OF).count() == 0


def test_untested_control_in_worklist(spark):
    regs = registers(spark, controls=[{"control_id": "C1", "control_name": "n", "control_owner": "o"}])
    items = W.attention_items(regs, AS_OF).collect()
    assert [(i.item_type, i.priority_score, i.severity, i.recommended_action) for i in items] == [
        ("Weak / Ineffective Control", 0, "Not Tested", "Confirm testing schedule and control ownership")]


def test_folded_summary_ignores_case_and_spaces(spark):
    def build(unit, status, result, link, source):
        return registers(
            spark,
            applications=[{"application_id": "APP1", "business_unit": unit}],
            risks=[{"risk_id": "R1", "application_id": "APP1", "risk_status": status, "residual_score": 18}],
            controls=[{"control_id": "C1", "risk_id": "R1"}],
            control_tests=[{"test_id": 1, "control_id": "C1", "test_result": result}],
            issues_actions=[{"action_id": "A1", "source_type": source, "linked_record_id": link,
                             "status": "Open", "due_date": day(-3)}])

    def summary(regs):
        return sorted(tuple(r) for r in S.executive_summary_folded(regs, AS_OF).collect())

    clean = summary(build("Retail", "Open", "Fail", "R1", "Risk"))
    messy = summary(build(" RETAIL ", "OPEN ", "fail", " r1", "risk "))
    assert clean == messy
    assert {r[0] for r in clean} == {"retail", "enterprise / audit"}


def test_policy_weights_and_thresholds(spark, data_root):
    import os

    from riskloom import runs
    from riskloom.policy import Policy

    folder = os.path.join(data_root, "sf0.001")
    default = {r.business_unit: tuple(r) for r in runs.executive_summary_policy(spark, folder).collect()}
    summary = {r.business_unit: r for r in runs.executive_summary(spark, folder).collect()}
    assert default == {u: (u, r.high_residual_risks, r.failed_control_tests, r.overdue_actions,
                           r.high_severity_incidents, r.risk_exposure_score, r.executive_rag)
                       for u, r in summary.items()}
    other = Policy(w_high_risk=1, w_failed_test=0, w_overdue_action=1, w_high_incident=2, red=2000, amber=500)
    for r in runs.executive_summary_policy(spark, folder, policy=other).collect():
        score = r.high_residual_risks + r.overdue_actions + 2 * r.high_severity_incidents
        assert r.risk_exposure_score == score
        assert r.executive_rag == ("Red" if score >= 2000 else "Amber" if score >= 500 else "Green")


def test_corrupt_scores_do_not_fail_the_scorecards(spark):
    # Made-up corrupt register rows: residual scores far outside 1 to 25.
    regs = registers(spark, risks=[
        {"risk_id": "R1", "risk_category": "Access", "risk_status": "Open", "residual_score": 250000},
        {"risk_id": "R2", "risk_category": "Access", "risk_status": "Open", "residual_score": 150000},
        {"risk_id": "R3", "risk_category": "Backup", "risk_status": "Open", "residual_score": 12}])
    themes = {r.risk_category: r for r in S.risk_themes(regs, AS_OF).collect()}
    assert themes["Access"].avg_residual_score is None and themes["Access"].high_residual_risks == 2
    assert float(themes["Backup"].avg_residual_score) == 12.0


def test_only_units_without_scores_average_zero(spark):
    units = ["Scored", "Beyond", "Unscored", "Empty"]
    scores = {"Scored": 4, "Beyond": 1000, "Unscored": None}
    regs = registers(
        spark, applications=[{"application_id": u, "business_unit": u} for u in units],
        risks=[{"risk_id": u, "application_id": u, "risk_status": "Open", "residual_score": s} for u, s in scores.items()])
    averages = {r.business_unit: r.avg_residual_score for r in S.executive_summary(regs, AS_OF).collect()}
    assert averages == {"Scored": 4, "Beyond": None, "Unscored": 0, "Empty": 0, "Enterprise / Audit": 0}
