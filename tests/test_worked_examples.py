"""Quality checks, drill-downs and trends on a few rows each, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import AS_OF, day, frame, registers

from riskloom.plans import actions, controls, quality, risks, scorecards, worklist
from riskloom.plans.profiles import application_risk_profile


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def same(df, *expected):
    assert rows(df) == sorted(expected, key=str)


@pytest.fixture(scope="module")
def small(spark):
    """Two units, a repeated risk, dangling and missing links, and tests with odd results."""
    def risk(i, app, theme, inherent, residual, status):
        return {"risk_id": i, "application_id": app, "risk_category": theme, "risk_title": i, "risk_owner": "Kim", "inherent_score": inherent,
                "residual_score": residual, "risk_status": status, "identified_date": day(-100)}

    def action(i, source, link, status, due, severity="High", owner="Lee"):
        return {"action_id": i, "source_type": source, "linked_record_id": link, "action_title": i, "action_owner": owner,
                "status": status, "due_date": due, "severity": severity}

    repeated = risk("R1", "A1", "Access", 20, 15, "Open")
    tested = [(1, "C1", "Pass"), (2, "C1", "Fail"), (3, "C1", "Fail"), (3, "C1", "Fail"), (4, "C2", "Pass"), (5, None, "pass"), (6, "C9", None)]
    return registers(
        spark,
        applications=[{"application_id": "A1", "application_name": "One", "business_unit": "Loans", "criticality": "High"},
                      {"application_id": "A2", "application_name": "Two", "business_unit": None, "criticality": "Low"}],
        risks=[repeated, repeated, risk("R2", "A1", None, 8, None, "closed"), risk("R3", "A2", "Access", 25, 20, "Closed"),
               risk("R4", "A9", "Access", 14, 7, "Open"), risk("R5", None, "Access", 26, 30, None)],
        controls=[{"control_id": c, "risk_id": r, "control_name": c, "control_owner": "Kim", "key_control": k}
                  for c, r, k in (("C1", "R1", "Y"), ("C2", "R3", "y"), ("C3", "R3", "Y"), ("C4", None, None), ("C5", "R0", "Y"))],
        control_tests=[{"test_id": i, "control_id": c, "test_result": t, "test_date": dt.date(2026, 3 + i // 4, i)} for i, c, t in tested],
        incidents=[{"incident_id": i, "application_id": a, "severity": s} for i, a, s in
                   (("I1", "A1", "Major"), ("I1", "A1", "Major"), ("I2", "A1", "high"), ("I3", "A0", "High"), ("I4", None, "Low"))],
        issues_actions=[
            action("a", "Risk", "R1", "Open", day(-1)), action("b", "Risk", " R1", "Overdue", day(0)), action("c", "Risk", None, "In progress", day(-91)),
            action("d", "Control Test", "3", "Overdue", None), action("e", "Control Test", "03", "Closed", day(-5)),
            action("f", "Control Test", "C1", "open", day(-40), None, None), action("g", "Incident PIR", "I1", None, day(-5)),
            action("h", "Audit Finding", "I1", "Open", day(3)), action("i", None, "R1", "Closed", day(-5)), action("a", "Risk", "R1", "Open", day(-1))])


def test_score_contradictions(small):
    same(risks.score_consistency_checks(small.risks, AS_OF), ("residual above inherent", 1), ("score out of range", 1), ("missing score", 1),
         ("target before identified", 0), ("identified after as_of", 0))


def test_status_labels_that_disagree_with_due_dates(small):
    late, early = "past due, not labelled overdue", "labelled overdue, not past due"
    same(actions.action_status_mismatch(small.issues_actions, AS_OF), *[("a", "Open", day(-1), "Lee", late)] * 2,
         ("b", "Overdue", day(0), "Lee", early), ("c", "In progress", day(-91), "Lee", late), ("d", "Overdue", None, "Lee", early))


def test_broken_links(small):
    same(quality.referential_integrity_checks(small), ("risks.application_id", 6, 1, 1), ("controls.risk_id", 5, 1, 1),
         ("control_tests.control_id", 7, 1, 1), ("incidents.application_id", 5, 1, 1), ("issues_actions Risk", 4, 1, 1),
         ("issues_actions Control Test", 3, 0, 2), ("issues_actions Incident PIR", 1, 0, 0))
    same(quality.orphan_link_report(small), ("Risk", 4, 1, 2, 1), ("Control Test", 3, 0, 1, 2), ("Incident PIR", 1, 0, 1, 0),
         ("Audit Finding", 1, 0, 0, 1), (None, 1, 0, 0, 1))


def test_repeated_keys(spark, small):
    conflicting = frame(spark, "controls", [{"control_id": "K"}, {"control_id": "K", "control_owner": ""}, {"control_id": "L"}])
    changed = type(small)(**{**dict(small.items()), "controls": conflicting})
    same(quality.duplicate_key_report(changed), ("applications", "application_id", 2, 2, 0, 0, 0), ("risks", "risk_id", 6, 5, 1, 1, 0),
         ("controls", "control_id", 3, 2, 1, 1, 1), ("control_tests", "test_id", 7, 6, 1, 1, 0),
         ("incidents", "incident_id", 5, 4, 1, 1, 0), ("issues_actions", "action_id", 10, 9, 1, 1, 0))


def test_risk_drill_downs(small):
    same(scorecards.theme_unit_matrix(risks.risk_base(small.risks, small.applications, AS_OF)), ("Loans", "Access", 2, 2, Decimal("15.00")),
         ("Loans", None, 1, 0, None), (None, "Access", 1, 0, Decimal("7.00")))
    same(risks.rating_matrix(small.risks), ("Critical", "High", 2), ("Medium", "Low", 2))


def test_control_drill_downs(small):
    base = risks.risk_base(small.risks, small.applications, AS_OF)
    verdicts = controls.control_effectiveness(small.controls, small.control_tests, base)
    same(controls.effectiveness_by_unit(verdicts), ("Loans", "Ineffective", 2, 2, 0), (None, "Effective", 1, 0, 0), (None, "Not Tested", 3, 2, 2))
    same(application_risk_profile(small), ("A1", "Loans", "High", 2, 1, 1, 1, 2, 1), ("A2", None, "Low", 0, 0, 2, 1, 0, 0))
    once = controls.control_effectiveness_distinct_tests(small.controls, small.control_tests, base)
    assert {(r.total_tests, r.failed_tests) for r in once.filter("control_id = 'C1'").collect()} == {(3, 2)}


def test_testing_trends(small):
    march, april = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
    same(controls.monthly_test_results(small.control_tests), (march, 4, 1, 3, 0, 0, 1, Decimal("25.00")), (april, 3, 1, 0, 0, 2, 2, Decimal("33.33")))
    january = dt.date(2026, 1, 1)
    same(controls.control_effectiveness_by_quarter(small.control_tests), ("C1", january, 4, 1, 3, 0, Decimal("25.00"), "Ineffective"),
         ("C2", april, 1, 1, 0, 0, Decimal("100.00"), "Effective"), (None, april, 1, 0, 0, 0, Decimal("0.00"), "Needs Attention"),
         ("C9", april, 1, 0, 0, 0, Decimal("0.00"), "Needs Attention"))


def test_worklist_rollups(small):
    items = worklist.attention_items(small, AS_OF)
    risk, control, action = "High Residual Risk", "Weak / Ineffective Control", "Overdue Remediation"
    # Each copy of action a meets both copies of its risk; f names a control, c nothing, and neither can be traced.
    same(worklist.attention_by_unit(items), ("Loans", risk, 2, 1, 15), ("Loans", control, 2, 1, 3), (None, control, 3, 3, 0),
         ("Loans", action, 4, 1, 1), ("Enterprise / Audit", action, 2, 2, 91))
    same(worklist.owner_workload(items), ("Kim", 2, 5, 0, 7, 15), ("Lee", 0, 0, 5, 5, 91), (None, 0, 0, 1, 1, 40))


def test_overdue_actions_by_band_and_severity(small):
    found = {(r.severity, r.actions, r.oldest_days) for r in actions.ageing_band_summary(actions.overdue_actions(small.issues_actions, AS_OF)).collect()}
    assert found == {("High", 2, 1), ("High", 1, 91), (None, 1, 40)}
