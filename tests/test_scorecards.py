"""Scorecards, their parts and lineage reports on a few rows, with every column worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import AS_OF, day, frame
from test_worked_examples import same, small

from riskloom.plans import actions, controls, risks, scorecards
from riskloom.sources.registers import Registers

MARCH = dt.date(2026, 3, 1)


@pytest.fixture(scope="module")
def registers(spark, small):
    """The small registers with a partial test, a breached incident, uncovered and overdue risks, and shared controls."""
    more = {
        "control_tests": [{"test_id": 8, "control_id": "C1", "test_result": "Partial", "test_date": dt.date(2026, 5, 30), "failed_samples": 4}],
        "incidents": [{"incident_id": "I5", "application_id": "A1", "severity": "Low", "sla_breached": 1}],
        "risks": [{"risk_id": "R6", "application_id": "A1", "risk_category": "Access", "residual_score": 15, "risk_status": "Open", "target_treatment_date": day(-3)},
                  {"risk_id": "R7", "application_id": "A1", "residual_score": 3, "risk_status": "Open", "target_treatment_date": day(0)}],
        "controls": [{"control_id": "C6", "risk_id": "R1", "key_control": "Y", "frequency": "Weekly"},
                     {"control_id": "C2", "risk_id": "R1", "key_control": "N", "frequency": "Monthly"}]}
    return Registers(**{name: table.unionByName(frame(spark, name, more.get(name, []))) for name, table in small.items()})


@pytest.fixture(scope="module")
def base(registers):
    return risks.risk_base(registers.risks, registers.applications, AS_OF)


def test_theme_rollups(registers):
    same(scorecards.theme_risk_rollup(registers.risks), ("Access", 4, 3, Decimal("13.00")), (None, 2, 0, Decimal("3.00")))
    # C1 has three failed tests and a partial one, and its risk is registered twice.
    same(scorecards.theme_control_rollup(registers), ("Access", 4, 6, 2), (None, 2, 0, 0))
    same(scorecards.theme_action_rollup(registers.issues_actions, registers.risks, AS_OF), ("Access", 1, 4))


def test_unit_rollups(registers, base):
    same(scorecards.unit_risk_rollup(base), ("Loans", 1, 4, 3, Decimal("12.00")), (None, 1, 1, 0, Decimal("7.00")))
    same(scorecards.unit_control_rollup(registers, base=base), ("Loans", 3, 6, 2), (None, 4, 0, 0))
    same(scorecards.incident_rollup(registers.incidents, registers.applications), ("Loans", 3, 2, 1), (None, 2, 1, 0))
    same(scorecards.unit_action_rollup(registers, AS_OF, base), ("Loans", 2, 4), ("Enterprise / Audit", 4, 2))


def test_risk_themes(registers):
    """Access scores 5 * 3 high risks + 6 failed tests + 4 * 4 overdue actions."""
    same(scorecards.risk_themes(registers, AS_OF), ("Access", 4, 3, Decimal("13.00"), 4, 6, 2, 1, 4, 37, "Priority 1"),
         (None, 2, 0, Decimal("3.00"), 0, 0, 0, 0, 0, 0, "Priority 2"))


def test_executive_summaries(registers):
    """Loans scores 5 * 3 high risks + 6 failed tests + 4 * 4 overdue actions + 3 * 2 severe incidents."""
    loans = ("Loans", 1, 4, 3, Decimal("12.00"), 3, 6, 2, 3, 2, 1, 2, 4, 43)
    fallback = ("Enterprise / Audit", 0, 0, 0, Decimal("0.00"), 0, 0, 0, 0, 0, 0, 4, 2, 8)
    nobody = (None, 0, 0, 0, Decimal("0.00"), 0, 0, 0, 0, 0, 0, 0, 0, 0)
    same(scorecards.executive_summary(registers, AS_OF), (*loans, "Amber"), (*fallback, "Green"), (*nobody, "Green"))
    same(scorecards.executive_summary_ranked(registers, AS_OF), (*loans, "Red"), (*fallback, "Amber"), (*nobody, "Green"))


def test_ratings_that_changed(registers):
    """No action was overdue in March.  Of two units without a score, the one without a name ranked first."""
    same(scorecards.rag_change_report(registers, MARCH, AS_OF), ("Loans", 27, 43, 16, "Red", "Red", False),
         ("Enterprise / Audit", 0, 8, 8, "Green", "Amber", True), (None, 0, 0, 0, "Amber", "Green", True))


def test_risks_behind_and_without_cover(registers, base):
    same(risks.treatment_overdue_risks(base, AS_OF), ("R6", "Loans", "Access", None, 15, "High", "Open", day(-3), 3))
    same(risks.uncovered_risks(base, registers.controls), ("R6", "A1", "Loans", "Access", None, None, 15, "Open"))
    # Both copies of the action meet both copies of the risk; a leading space doesn't match.
    same(actions.risk_linked_actions(registers.issues_actions, base), *[("a", "R1", "Open", day(-1), "High", "Lee", "Access", "Loans", 15, "Open")] * 4)


def test_controls_tested_in_time(registers, base):
    found = controls.control_testing_currency(registers.controls, controls.test_summary(registers.control_tests), base, AS_OF)
    got = {(r.control_id, r.frequency, r.latest_test_date, r.days_since_test, r.allowed_days, r.testing_status) for r in found.collect()}
    april = dt.date(2026, 4, 4)
    assert got == {("C1", None, dt.date(2026, 5, 30), 2, None, "No interval"), ("C2", None, april, 58, None, "No interval"), ("C2", "Monthly", april, 58, 31, "Late"),
                   ("C6", "Weekly", None, None, 7, "Never tested"), *((c, None, None, None, None, "Never tested") for c in ("C3", "C4", "C5"))}


def test_key_controls_of_high_risks(registers, base):
    """Of the key controls of R1, one fails its tests and one was never tested."""
    found = controls.key_control_coverage(base, controls.control_effectiveness(registers.controls, registers.control_tests, base))
    got = sorted((r.risk_id, r.controls, r.key_controls, r.effective_key_controls, r.coverage_status) for r in found.collect())
    assert got == [("R1", 3, 2, 0, "No effective key control")] * 2 + [("R6", 0, 0, 0, "No controls")]


def test_summary_and_lineage_of_tests(registers, base):
    same(controls.test_summary(registers.control_tests), ("C1", 5, 1, 3, 1, 4, dt.date(2026, 5, 30)), ("C2", 1, 1, 0, 0, 0, dt.date(2026, 4, 4)),
         ("C9", 1, 0, 0, 0, 0, dt.date(2026, 4, 6)), (None, 1, 0, 0, 0, 0, dt.date(2026, 4, 5)))
    loans = ("R1", "Access", "A1", "One", "Loans")
    lineage = controls.test_lineage(registers.control_tests, registers.controls, base).filter("test_id >= 4")
    same(lineage, (4, "C2", "Pass", dt.date(2026, 4, 4), "C2", None, "R3", "Access", "A2", "Two", None), *[(4, "C2", "Pass", dt.date(2026, 4, 4), None, None, *loans)] * 2,
         (5, None, "pass", dt.date(2026, 4, 5), *[None] * 7), (6, "C9", None, dt.date(2026, 4, 6), *[None] * 7),
         *[(8, "C1", "Partial", dt.date(2026, 5, 30), "C1", None, *loans)] * 2)
