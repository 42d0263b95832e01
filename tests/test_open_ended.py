"""Queries without a single right answer: checked by brute force, held-out accuracy or invariants."""

import datetime as dt
import os
import random

from builders import AS_OF, counting_reads, registers

from riskloom import runs
from riskloom.plans.models import WEIGHT_GRID, control_failure_model


def test_dashboard_orders_follow_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = runs.dashboard_sort_orders(spark, folder).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report_name, []).append(r)
    assert set(by_report) == {"high_residual_risks", "risk_themes", "executive_summary_ranked",
                              "data_quality_checks"}
    assert len(by_report["high_residual_risks"]) == runs.high_residual_risks(spark, folder).count()
    for name, part in by_report.items():
        part.sort(key=lambda r: r.position)
        assert [r.position for r in part] == list(range(1, len(part) + 1)), name
        expected = sorted(part, key=lambda r: (r.score is None, -(r.score or 0), r.item is not None, r.item or ""))
        assert [(r.score, r.item) for r in part] == [(r.score, r.item) for r in expected], name


def test_failure_model_finds_a_planted_signal(spark):
    rnd = random.Random(11)
    controls, tests = [], []
    for c in range(60):
        weak = c % 2 == 0
        controls.append({"control_id": f"C{c}", "risk_id": "R1", "control_name": "n",
                         "control_type": "Detective" if weak else "Preventive", "frequency": "Monthly"})
        for k in range(30):
            day = AS_OF - dt.timedelta(days=600 - 20 * k + c % 7)
            # Made-up results: weak controls fail four times in five, the others rarely.
            failed = rnd.random() < (0.8 if weak else 0.05)
            tests.append({"test_id": c * 100 + k, "control_id": f"C{c}", "test_date": day,
                          "test_result": "Fail" if failed else "Pass"})
    regs = registers(spark, controls=controls, control_tests=tests,
                     risks=[{"risk_id": "R1", "risk_category": "Access", "residual_score": 10}])
    regs.control_tests, read = counting_reads(regs.control_tests, "test_result")
    scored = control_failure_model(regs, AS_OF).collect()
    assert read.value <= 4 * len(tests)  # not once more for each pass of the training
    assert len(scored) == 60
    assert scored[0].holdout_auc > 0.8
    weak = [r.failure_probability for r in scored if int(r.control_id[1:]) % 2 == 0]
    strong = [r.failure_probability for r in scored if int(r.control_id[1:]) % 2 == 1]
    assert min(weak) > max(strong)


def test_calibration_candidates_are_consistent(spark, data_root):
    out = runs.exposure_threshold_calibration(spark, os.path.join(data_root, "sf0.001")).collect()
    n = 1
    for values in WEIGHT_GRID.values():
        n *= len(values)
    assert len(out) == n and sorted(r.rank_no for r in out) == list(range(1, n + 1))
    units = runs.executive_summary(spark, os.path.join(data_root, "sf0.001")).count()
    for r in out:
        assert r.red_units + r.amber_units + r.green_units == r.units == units
        assert r.amber_per_100_risks <= r.red_per_100_risks
        assert 0 <= r.stable_units <= r.units
    assert any((r.w_high_risk, r.w_failed_test, r.w_overdue_action, r.w_high_incident) == (5, 1, 4, 3) for r in out)
    ranked = sorted(out, key=lambda r: r.rank_no)
    assert [r.stable_share for r in ranked] == sorted((r.stable_share for r in ranked), reverse=True)
