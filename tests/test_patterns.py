"""Bursts, controls failing together, samples, subtotals and repeats, with results worked out by hand."""

import datetime as dt
import os
import re
from collections import Counter
from decimal import Decimal

import pytest
from builders import frame, registers

from riskloom.operators import spread
from riskloom.plans import assurance, history, patterns, scorecards
from riskloom.plans.risks import risk_base
from riskloom.streaming import summaries

START = dt.datetime(2026, 3, 1, 22)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def bursts(spark):
    """Three incidents in a row on A, exactly a week apart, then one a microsecond later than that; B has copies only."""
    hours = [0, 1, 169, 169 + 168, 169 + 168 + 168]
    found = [{"incident_id": f"i{k}", "application_id": "A", "severity": ("High", "high")[k % 2], "sla_breached": k % 2, "opened_at": START + dt.timedelta(hours=h)}
             for k, h in enumerate(hours)]
    found[4]["opened_at"] += dt.timedelta(microseconds=1)
    other = [{"incident_id": "b", "application_id": "B", "opened_at": START}] * 4 + [{"incident_id": f"n{k}", "opened_at": START} for k in range(4)]
    return frame(spark, "incidents", found + found[:2] + other), [("A", START, START + dt.timedelta(hours=337), 4, 2, 2)]


def test_incident_bursts(bursts):
    incidents, expected = bursts
    assert rows(patterns.incident_bursts(incidents.repartition(5))) == expected
    assert len(rows(patterns.incident_bursts(incidents, gap_days=8, min_incidents=1))) == 2


def test_bursts_from_a_stream_in_any_order(spark, bursts, scratch):
    incidents, expected = bursts
    landing, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "checkpoint", "sink"))
    for part in ("incident_id = 'i3'", "incident_id <> 'i1'", "incident_id IN ('i1', 'b')"):
        incidents.filter(part).write.mode("append").parquet(landing)
        summaries.incident_burst_stream(spark, landing, checkpoint, sink, max_files=1)
    assert rows(summaries.current_incident_bursts(spark, sink)) == expected


@pytest.fixture(scope="module")
def tested(spark):
    """Controls named a, b and c on applications A and B, tested in two months."""
    controls = [{"control_id": f"{n}{x}", "risk_id": x, "control_name": n} for n in "abc" for x in "AB"] + [{"control_id": "lost", "risk_id": "?", "control_name": "a"}]
    risks = [{"risk_id": x, "application_id": x, "risk_category": x, "residual_score": s} for x, s in (("A", 20), ("B", 1))]
    results = [("aA", 1, "Fail"), ("aA", 1, "Fail"), ("bA", 1, "Fail"), ("cA", 1, "Pass"), ("aA", 2, "Fail"), ("bA", 2, "Fail"), ("cA", 2, "Fail"), ("aB", 1, "Fail"), ("bB", 1, "Partial"),
               ("cB", 1, "fail"), ("aB", 2, "Pass"), ("bB", 2, "Pass"), ("lost", 1, "Fail")]
    tests = [{"test_id": i, "control_id": c, "test_date": dt.date(2026, m, 1 + i), "test_result": t} for i, (c, m, t) in enumerate(results)]
    return frame(spark, "control_tests", tests * 2), frame(spark, "controls", controls), frame(spark, "risks", risks * 2)


def test_controls_failing_together(tested):
    assert rows(patterns.controls_failing_together(*tested)) == [("a + b", 2, 2, 2 / 3)]
    every = rows(patterns.controls_failing_together(*tested, min_cases=1))
    assert sorted(every) == [("a + b", 2, 2, 2 / 3), ("a + b + c", 3, 1, 0.5), ("a + c", 2, 1, 0.5), ("b + c", 2, 1, 0.5)]
    assert rows(patterns.controls_failing_together(tested[0].limit(0), *tested[1:])) == []


def test_retest_samples(spark, tested):
    """All of a small theme, each test once; of two kinds, the riskier one is drawn first as often as it should be."""
    tests, controls, risks = tested
    sample = rows(assurance.retest_sample(*tested, per_theme=6))
    assert [(r[0], r[1]) for r in sample] == [("A", i) for i in range(1, 7)] + [("B", i) for i in range(1, 5)]
    assert sample == rows(assurance.retest_sample(tests.repartition(7), controls, risks, per_theme=6))
    assert len({r[2] for r in sample}) == 10 and sample != rows(assurance.retest_sample(*tested, per_theme=6, seed=2))
    two = risks.limit(0).unionByName(frame(spark, "risks", [{"risk_id": x, "residual_score": s} for x, s in (("A", 9), ("B", 3))]))
    first = Counter()
    many = frame(spark, "control_tests", [{"test_id": i, "control_id": "aA" if i % 2 else "aB", "test_result": "Pass"} for i in range(4000)])
    for row in assurance.retest_sample(many, controls, two, per_theme=400).collect():
        first[row.residual_score] += 1
    assert 0.68 < first[9] / 400 < 0.80  # three times as likely, a little less as they run out


def test_retest_samples_spread_a_larger_feed_over_more_tasks(tested, monkeypatch):
    before = rows(assurance.retest_sample(*tested))
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 3)
    sample = assurance.retest_sample(*tested)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(test_id#\d+L, {1 + tested[0].count() // 3}\), REPARTITION_BY_NUM", plan)
    assert rows(sample) == before


def test_exposure_subtotals(spark):
    apps = [{"application_id": "A", "business_unit": "Loans", "criticality": "High"}, {"application_id": "B", "business_unit": None, "criticality": "High"}]
    found = [("1", "A", "Access", 20), ("1", "A", "Access", 20), ("2", "A", None, 9), ("3", "B", "Access", None), ("4", "B", "Access", 15)]
    risks = [{"risk_id": i, "application_id": a, "risk_category": c, "residual_score": s, "risk_status": "Open"} for i, a, c, s in found] + [{"risk_id": "5", "application_id": "A"}]
    base = risk_base(frame(spark, "risks", risks), frame(spark, "applications", apps))
    got = {tuple(r)[:6]: tuple(r)[6:] for r in scorecards.exposure_subtotals(base).collect()}
    assert got["Loans", "Access", "High", False, False, False] == (1, 1, 2, Decimal("20.00"))
    assert got["Loans", None, "High", False, False, False] == (1, 1, 0, Decimal("9.00"))
    assert got["Loans", None, None, False, True, True] == (1, 2, 2, Decimal("16.33"))
    assert got[None, None, None, False, True, True] == (1, 2, 1, Decimal("15.00"))
    assert got[None, None, None, True, False, True] == (1, 1, 0, Decimal("9.00"))
    assert got[None, None, None, True, True, True] == (2, 4, 3, Decimal("16.00"))
    assert len(got) == 16
    assert scorecards.exposure_subtotals(base.limit(0)).count() == 0


def test_findings_raised_again(spark):
    actions = [{"action_id": a, "action_title": t, "source_type": "Risk", "linked_record_id": r} for a, t, r in
               (("a", "Fix", "R"), ("b", "Fix", "R"), ("c", "Fix", "R"), ("d", "fix", "R"), ("e", "Fix", "S"), ("f", "Fix", "R"))]
    tables = registers(spark, issues_actions=actions * 2, risks=[{"risk_id": "R", "application_id": "A"}, {"risk_id": "S"}])
    log = [("a", "2025-01-01", "Open"), ("a", "2025-02-01", "Closed"), ("b", "2025-01-05", "Open"), ("b", "2025-02-01", "Closed"), ("c", "2025-02-01", "Open"),
           ("d", "2025-02-02", "Open"), ("e", "2025-02-02", "Open"), ("f", "2026-02-01", "Open"), ("c", "2025-02-09", "Closed"), ("c", "2025-03-01", "Open")]
    changes = frame(spark, "action_changes", [{"change_id": i, "action_id": a, "changed_at": dt.datetime.fromisoformat(d), "status": s} for i, (a, d, s) in enumerate(log)])
    assert rows(history.repeat_findings(changes.unionByName(changes), tables)) == [("f", "A", "Fix", dt.date(2026, 2, 1), 2, "b", dt.date(2025, 2, 1))]
    assert rows(history.repeat_findings(changes, tables, window_days=364)) == []


def test_register_and_log_that_disagree(spark):
    day, moment = dt.date(2026, 1, 1), dt.datetime(2026, 1, 2)
    actions = frame(spark, "issues_actions", [{"action_id": a, "status": s, "due_date": d} for a, s, d in
                                              (("same", None, day), ("status", "closed", day), ("due", "Open", None), ("both", "Open", day), ("unlogged", "Open", day))] * 2)
    log = [("same", None, day), ("status", "Closed", day), ("due", "Open", day), ("both", None, None), ("unregistered", "Open", day)]
    changes = frame(spark, "action_changes", [{"change_id": i, "action_id": a, "changed_at": moment, "status": s, "due_date": d} for i, (a, s, d) in enumerate(log)]
                    + [{"change_id": -1, "action_id": "same", "changed_at": moment, "status": "Open"}])
    assert rows(history.action_log_reconciliation(changes, actions)) == [
        ("both", "both", "Open", day, None, None, moment), ("due", "due date", "Open", None, "Open", day, moment), ("status", "status", "closed", day, "Closed", day, moment),
        ("unlogged", "not in log", "Open", day, None, None, None), ("unregistered", "not in register", None, None, "Open", day, moment)]
