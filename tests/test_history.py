"""Reports from change logs and on test assurance, with rows and results worked out by hand."""

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from builders import counting_reads, frame, registers
from pyspark.sql import functions as F

from riskloom.jobs.backfill import backfill_backlog
from riskloom.operators import spread
from riskloom.plans import assurance, dossiers, history
from riskloom.plans.actions import action_lineage
from riskloom.plans.models import late_action_model
from riskloom.plans.risks import risk_base
from riskloom.sources.registers import Registers
from riskloom.streaming import summaries


def day(text):
    return dt.date.fromisoformat(text) if text else None


def changes(spark, *rows):
    """Action changes from (action, day, status, due date), numbered in the order given."""
    return frame(spark, "action_changes", [
        {"change_id": i, "action_id": a, "changed_at": dt.datetime.fromisoformat(at), "status": s, "due_date": day(due)}
        for i, (a, at, s, due) in enumerate(rows)])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def owned(spark):
    return registers(
        spark, applications=[{"application_id": "A", "application_name": "App", "business_unit": "Loans"}],
        risks=[{"risk_id": "R", "application_id": "A", "risk_category": "Access", "risk_title": "T", "risk_owner": " Kim\t",
                "residual_score": 20, "risk_status": "Open"}] * 2,
        controls=[{"control_id": "C", "risk_id": "R", "control_owner": "Lee"}, {"control_id": "C0", "risk_id": "R"}],
        control_tests=[{"test_id": 7, "control_id": "C"}],
        issues_actions=[{"action_id": a, "source_type": "Risk", "linked_record_id": "R", "severity": "High", "due_date": day("2025-03-10"), "status": "Open"}
                        for a in ("x", "x", "y")])


def test_backlog_at_month_ends(spark, owned, scratch):
    log = changes(spark, ("x", "2025-01-05", "Open", "2025-02-27"), ("x", "2025-03-31T23:59:00", "Closed", "2025-02-27"),
                  ("x", "2025-04-30", "Open", None), ("unknown", "2025-03-02", "Open", "2025-03-31"), ("y", "2025-01-01", None, "2025-01-01"))
    log = log.unionByName(log)
    fallback = "Enterprise / Audit"
    expected = [(day("2025-01-31"), "Loans", 1, 0), (day("2025-02-28"), "Loans", 1, 1), (day("2025-03-31"), fallback, 1, 0),
                (day("2025-04-30"), fallback, 1, 1), (day("2025-04-30"), "Loans", 1, 0)]
    store = os.path.join(scratch, "backlog")
    stored = backfill_backlog(spark, log, owned, day("2025-01-31"), day("2025-04-30"), store)
    assert rows(stored) == sorted(expected, key=str)
    # A month without open actions any more loses its rows; the others stay.
    backfill_backlog(spark, log.filter("action_id <> 'x'"), owned, day("2025-02-28"), day("2025-02-28"), store)
    assert {r.as_of.month for r in spark.read.parquet(store).filter("open_actions > 0").collect()} == {1, 3, 4}
    assert backfill_backlog(spark, log, owned, day("2025-02-01"), day("2025-02-20"), store).count() == 0


def test_closure_counts_from_the_last_reopening(spark, owned):
    log = changes(spark, ("x", "2025-01-05", "Open", None), ("x", "2025-02-01", "Closed", None), ("x", "2025-02-02", None, None),
                  ("x", "2025-03-12", "Closed", None), ("x", "2025-03-20", "Closed", None), ("y", "2025-03-05", "Closed", None))
    assert rows(history.action_closure_lag(log, owned)) == [("Loans", "High", 2, 1, Decimal("50.00"), -1.5, -1.5)]
    assert rows(history.action_closure_lag(log, owned, day("2025-02-01"))) == [("Loans", "High", 1, 1, Decimal("100.00"), -37.0, -37.0)]


def test_due_dates_moved_later(spark):
    log = changes(spark, ("x", "2025-01-01", "Open", "2026-05-01"), ("x", "2025-02-01", "Open", None), ("x", "2025-03-01", "Open", "2026-05-11"),
                  ("x", "2025-04-01", "Open", "2026-05-06"), ("x", "2025-05-01", "Open", "2026-07-06"), ("y", "2025-01-01", "Open", "2026-05-01"))
    assert rows(history.action_due_date_slippage(log.unionByName(log))) == [("x", "Open", day("2026-05-01"), day("2026-07-06"), 2, 71, True)]


def test_open_actions_when_incidents_began(spark, owned):
    """Reopened, moved and repeated changes; an unregistered application; and incidents at the moment of a change."""
    log = changes(spark, ("x", "2025-01-05", "Open", "2025-01-09"), ("x", "2025-01-12T10:00", "Closed", "2025-01-09"), ("x", "2025-01-20", "Overdue", "2025-01-09"),
                  ("y", "2025-01-10", "Open", None), ("y", "2025-01-11", None, "2025-01-01"), ("y", "2025-01-12", "Open", "2025-01-12"),
                  ("z", "2025-01-01", "Open", "2025-01-01"), ("lost", "2025-01-01", "Open", "2025-01-01"))
    moments = ["2025-01-05", "2025-01-05T00:00:01", "2025-01-09T23:59", "2025-01-10", "2025-01-10T12:00", "2025-01-12T10:00", "2025-01-12T11:00", "2025-01-13", "2026-02-01"]
    incidents = [{"incident_id": moment, "application_id": "A", "opened_at": dt.datetime.fromisoformat(moment)} for moment in moments]
    other = [{"incident_id": i, "application_id": a, "opened_at": dt.datetime(2025, 2, 1)} for i, a in (("none", None), ("unregistered", "B"), ("quiet", "C"))]
    tables = dict(owned.items())
    tables["incidents"] = frame(spark, "incidents", [*incidents, *incidents, *other])
    tables["issues_actions"] = owned.issues_actions.unionByName(frame(
        spark, "issues_actions", [{"action_id": "z", "source_type": "Incident PIR", "linked_record_id": "unregistered"}, {"action_id": "y", "source_type": "Control Test", "linked_record_id": "7"},
                                  {"action_id": "lost", "source_type": "risk", "linked_record_id": "R"}]))
    got = history.open_actions_at_incident(log.unionByName(log), Registers(**tables)).collect()
    assert {r.incident_id: (r.open_actions, r.overdue_actions) for r in got} == {
        **dict(zip(moments, [(0, 0), (1, 0), (1, 0), (1, 1), (2, 1), (2, 1), (1, 0), (1, 1), (2, 2)])), "none": (0, 0), "unregistered": (1, 1), "quiet": (0, 0)}
    assert len(got) == 12


def test_survival_counts_unfinished_actions(spark):
    """Twenty actions: those still open leave the estimate when they stop being watched."""
    closed, watched = [2, 2, 5, 5, 5, 9, 12], [1, 2, 2, 4, 5, 8, 9, 10, 11, 12, 12, 13, 20]
    as_of = dt.date(2026, 6, 1)
    log, actions = [], []
    for i, days in enumerate(closed):
        log += [(f"c{i}", "2026-01-01T23:00", "Open", None), (f"c{i}", (dt.date(2026, 1, 1) + dt.timedelta(days=days)).isoformat(), "Closed", None), (f"c{i}", "2026-03-01", "Closed", None)]
    for i, days in enumerate(watched):
        log += [(f"w{i}", (as_of - dt.timedelta(days=days)).isoformat(), "Closed", None), (f"w{i}", as_of.isoformat(), None if i % 2 else "closed", None), (f"w{i}", "2026-06-02", "Closed", None)]
    actions = frame(spark, "issues_actions", [{"action_id": a, "severity": "High"} for a in {a for a, *_ in log}] * 2)
    share, expected = 1.0, []
    for days in (2, 5, 9, 12):
        at_risk = sum(d >= days for d in closed + watched)
        share *= 1 - closed.count(days) / at_risk
        expected.append(("High", days, at_risk, closed.count(days), pytest.approx(share)))
    assert expected[0][2:4] == (19, 2) and expected[3][2:4] == (5, 1)
    got = history.action_closure_survival(changes(spark, *log), actions, as_of).orderBy("days").collect()
    assert [tuple(r) for r in got] == expected


def test_last_open_action_ends_the_survival(spark):
    log = changes(spark, ("a", "2026-01-01", "Open", None), ("a", "2026-01-04", "Closed", None))
    assert rows(history.action_closure_survival(log, frame(spark, "issues_actions", [{"action_id": "a"}, {"action_id": "never changed"}]))) == [(None, 3, 1, 1, 0.0)]


def test_paths_of_incidents(spark):
    start = dt.datetime(2026, 1, 1)
    log = [("a", 0, "Assigned"), ("a", 2, "Resolved"), ("a", 3, "Assigned"), ("a", 9, "Resolved"), ("b", 0, "Assigned"), ("b", 1, "Assigned"), ("b", 4.5, "Resolved"),
           ("b", 5, "Assigned"), ("b", 5, "Resolved"), ("c", 0, None), ("c", 1, "resolved")]
    log = frame(spark, "incident_changes", [{"change_id": i, "incident_id": k, "changed_at": start + dt.timedelta(hours=h), "state": s} for i, (k, h, s) in enumerate(log)])
    reopened = "Assigned > Resolved > Assigned > Resolved"
    assert rows(history.incident_state_paths(log.unionByName(log).repartition(3))) == sorted([
        (reopened, 1, "Assigned", 2, 3.25), (reopened, 2, "Resolved", 2, 0.75), (reopened, 3, "Assigned", 2, 3.0), (reopened, 4, "Resolved", 2, None),
        ("(none) > resolved", 1, "(none)", 1, 1.0), ("(none) > resolved", 2, "resolved", 1, None)], key=str)


def test_failure_rates_that_shift(spark, owned):
    """The rate rises from a tenth to a half on day 40; without that, chance alone is no shift."""
    def tested(control, rate):
        return [(control, day("2026-01-01") + dt.timedelta(days=i // 10), "Fail" if i % 10 < 10 * rate(i // 10) else ("Partial", "Pass")[i % 2]) for i in range(800)]

    log = tested("C", lambda d: 0.5 if d >= 40 else 0.1) + tested("unknown", lambda d: 0.2) + [("even", day("2026-01-01"), "Fail"), ("C", day("2026-01-01"), "fail")]
    tests = frame(spark, "control_tests", [{"test_id": i, "control_id": c, "test_date": d, "test_result": t} for i, (c, d, t) in enumerate(log)])
    controls = owned.controls.unionByName(frame(spark, "controls", [{"control_id": "even", "risk_id": "E"}]))
    risks = owned.risks.unionByName(frame(spark, "risks", [{"risk_id": "E", "risk_category": "Even"}]))
    got = {r.risk_category: tuple(r)[1:] for r in assurance.failure_rate_shifts(tests.unionByName(tests), controls, risks).collect()}
    assert got["Access"] == (800, day("2026-02-10"), 0.1, 0.5, pytest.approx(2 * (40 * math.log(1 / 3) + 360 * math.log(9 / 7) + 200 * math.log(5 / 3) + 200 * math.log(5 / 7))), True)
    assert got["Even"] == (1, None, None, None, None, False)
    assert got[None][0] == 800 and got[None][4] == pytest.approx(0, abs=1e-9) and not got[None][5]


def test_incident_trend(spark):
    opened = dt.datetime(2026, 4, 30, 12)
    incidents = frame(spark, "incidents", [{"incident_id": i, "severity": None, "sla_breached": s, "opened_at": opened} for i, s in (("a", 1), ("a", 1), ("b", None))])
    log = frame(spark, "incident_changes", [
        {"change_id": 1, "incident_id": "a", "changed_at": opened + dt.timedelta(hours=1, minutes=30), "state": "Resolved"},
        {"change_id": 2, "incident_id": "b", "changed_at": opened, "state": "Resolved"}, {"change_id": 3, "incident_id": "b", "changed_at": opened, "state": "Assigned"}])
    assert rows(history.incident_resolution_trend(incidents, log)) == [(day("2026-04-01"), None, 2, 1, 1, 1, 1.5, 32)]


def test_failure_streaks(spark, monkeypatch):
    results = [("C", "2025-01-01", "Fail"), ("C", "2025-01-01", "Pass"), ("C", "2025-01-01", "Partial"), ("C", "2025-01-02", "fail"), ("C", "2025-01-03", "Fail"),
               ("C", "2025-01-03", "Fail"), ("C", "2025-01-04", "Pass"), ("C", "2025-01-04", "Fail"), ("D", "2025-01-01", "Pass"), (None, "2025-01-01", "Fail")]
    tests = frame(spark, "control_tests", [{"test_id": i, "control_id": c, "test_date": day(d), "test_result": r} for i, (c, d, r) in enumerate(results)])
    assert rows(assurance.control_failure_streaks(tests.unionByName(tests))) == [("C", 7, 1, day("2025-01-04"), 3), ("D", 1, 0, None, 0)]
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 2)
    streaks = assurance.control_failure_streaks(tests)
    assert streaks.rdd.getNumPartitions() == 1 + tests.count() // 2  # a larger feed gets more tasks, not larger ones
    assert rows(streaks) == [("C", 7, 1, day("2025-01-04"), 3), ("D", 1, 0, None, 0)]


def test_incidents_that_follow_tests(spark, owned):
    tests = frame(spark, "control_tests", [{"test_id": i, "control_id": "C", "test_date": day(d), "test_result": "Fail"}
                                           for i, d in enumerate(["2025-01-01", "2025-01-02", "2025-04-02", "2026-03-03"])])
    incidents = frame(spark, "incidents", [{"incident_id": "i", "application_id": "A", "opened_at": dt.datetime(2025, 4, 2, 23)}] * 2)
    got = assurance.incidents_after_failed_tests(tests, owned.controls, owned.risks, incidents)
    assert rows(got) == [("Access", "Fail", 3, 1, Decimal("33.33"))]


def test_testers_who_own_what_they_test(spark, owned):
    testers = ["Lee ", "\tKim", "lee", None, " "]
    tests = frame(spark, "control_tests", [{"test_id": i, "control_id": "C", "test_date": day("2025-01-01"), "tester": t} for i, t in enumerate(testers)])
    got = assurance.test_independence_conflicts(tests, owned.controls, owned.risks).select("test_id", "tester", "conflict")
    assert rows(got) == [(0, "Lee", "control owner"), (1, "Kim", "risk owner")]


def test_tracing_by_control_is_a_choice(spark, owned):
    linked = ["C", " C", "7", "8", None]
    actions = frame(spark, "issues_actions", [{"action_id": str(i), "source_type": "Control Test", "linked_record_id": k} for i, k in enumerate(linked)])
    tables = (actions, risk_base(owned.risks, owned.applications), owned.controls, owned.control_tests, owned.incidents, owned.applications)
    found = [sorted(r.action_id for r in action_lineage(*tables, by_control=choice).filter("business_unit = 'Loans'").collect()) for choice in (False, True)]
    assert found == [["2", "2"], ["0", "0", "2", "2"]]  # the risk is registered twice
    assert action_lineage(*tables, by_control=True).select("action_id").distinct().count() == 5


def test_dossiers_are_written_as_json(spark, owned, scratch):
    [row] = dossiers.write_dossiers(dossiers.risk_dossiers(owned), os.path.join(scratch, "dossiers")).collect()
    assert (row.risk_id, [c.control_id for c in row.controls]) == ("R", ["C", "C0"])
    assert [(a.action_id, a.overdue) for a in row.open_actions] == [("x", True), ("y", True)]


def test_action_stream_in_any_order(spark, scratch):
    log = changes(spark, ("x", "2025-01-01", "Open", "2025-05-01"), ("x", "2025-03-01", None, None), ("x", "2025-02-01", "Closed", "2025-05-01"), ("y", "2025-01-01", "Open", None))
    landing, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "checkpoint", "sink"))
    for part in ("change_id = 1", "change_id IN (0, 1)", "change_id >= 2"):
        log.filter(part).write.mode("append").parquet(landing)
        summaries.action_register_stream(spark, landing, checkpoint, sink, max_files=1)
    assert rows(summaries.current_actions(spark, sink)) == [
        ("x", None, None, dt.datetime(2025, 3, 1), 3), ("y", "Open", None, dt.datetime(2025, 1, 1), 1)]


def test_alerts_follow_moved_due_dates(spark, scratch):
    """Made of slices in the wrong order: a late change withdraws an alert, and a date set again gives no second one."""
    log = changes(spark, ("x", "2026-01-01", "Open", "2026-01-10"), ("x", "2026-01-05", "Open", "2026-01-20"), ("x", "2026-01-22", "Overdue", "2026-01-20"),
                  ("x", "2026-02-01", "Open", "2026-03-01"), ("x", "2026-03-05T08:00", "Open", "2026-01-20"), ("x", "2026-03-05T09:00", "Closed", "2026-01-20"),
                  ("y", "2026-01-01", "Open", "2026-01-01"), ("y", "2026-01-02T12:00", None, "2026-01-01"), ("y", "2026-01-09", "closed", "2026-01-03"),
                  ("z", "2026-05-30", "Open", "2026-05-31"), ("late", "2026-06-02", "Open", "2026-01-01"), ("none", "2026-01-01", "Open", None))
    expected = sorted([("x", day("2026-01-20"), day("2026-01-21"), "Open"), ("x", day("2026-03-01"), day("2026-03-02"), "Open"),
                       ("y", day("2026-01-03"), day("2026-01-09"), "closed"), ("z", day("2026-05-31"), day("2026-06-01"), "Open")], key=str)
    assert rows(history.first_alerts(history.due_date_alerts(log.unionByName(log)))) == expected
    landing, checkpoint, sink = (os.path.join(scratch, p) for p in ("landing", "checkpoint", "sink"))
    seen = []
    for part in ("change_id IN (0, 3, 6, 11)", "change_id >= 4", "change_id IN (1, 2)"):
        log.filter(part).write.mode("append").parquet(landing)
        summaries.due_date_alert_stream(spark, landing, checkpoint, sink, max_files=1)
        seen.append(rows(summaries.current_due_date_alerts(spark, sink)))
    assert ("x", day("2026-01-10"), day("2026-01-11"), "Open") in seen[0] and seen[2] == expected


def test_late_actions_are_told_apart(spark):
    """Actions under way are closed in time and others never; later changes don't count."""
    log, start = [], dt.date(2025, 8, 1)
    for i in range(120):
        raised = start + dt.timedelta(days=2 * i)
        due = (raised + dt.timedelta(days=60)).isoformat()
        log.append((str(i), raised.isoformat(), "In progress" if i % 2 else "Open", due))
        if i % 2:
            log.append((str(i), (raised + dt.timedelta(days=50)).isoformat(), "Closed", due))
    log, actions = changes(spark, *log), frame(spark, "issues_actions", [])
    as_of = dt.date(2026, 3, 1)
    counted, read = counting_reads(log, "status")
    chances = {int(r.action_id): r.late_probability for r in late_action_model(counted, actions, as_of).collect()}
    assert read.value <= 6 * log.count()  # not once more for each pass of the training
    assert min(c for i, c in chances.items() if i % 2 == 0) > max(c for i, c in chances.items() if i % 2)
    past = {int(r.action_id) for r in late_action_model(log.filter(F.col("changed_at") < "2026-03-02"), actions, as_of).collect()}
    assert past == set(chances)
