"""Approximate reports stay within their stated error of exact answers computed here."""

import os

import pytest
from pyspark.sql import functions as F

from riskloom import runs


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_distinct_count_estimates_within_five_percent(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    exact = {r.business_unit: r for r in runs.executive_summary(spark, folder).collect()}
    approx = runs.approx_unit_distinct_counts(spark, folder).collect()
    assert {r.business_unit for r in approx} == set(exact)
    for r in approx:
        for col in ["applications_with_risks", "total_risks", "total_controls", "total_incidents", "open_actions"]:
            e, a = exact[r.business_unit][col], r[col]
            assert (a == 0) if e == 0 else abs(a - e) <= 0.05 * e, (r.business_unit, col, e, a)


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_quantiles_within_rank_error(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    risks = runs.risk_base(spark, folder).filter((F.col("risk_status") != "Closed") & F.col("residual_score").isNotNull())
    groups = {}
    for r in risks.select("risk_category", "residual_score").collect():
        groups.setdefault(r.risk_category, []).append(r.residual_score)
    for r in runs.residual_score_quantiles(spark, folder).collect():
        vals = groups[r.risk_category]
        assert r.open_risks == len(vals)
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)
    overdue = {}
    for r in runs.overdue_actions(spark, folder).select("severity", "days_overdue").collect():
        overdue.setdefault(r.severity, []).append(r.days_overdue)
    for r in runs.days_overdue_quantiles(spark, folder).collect():
        vals = overdue[r.severity]
        assert r.actions == len(vals)
        assert _rank_ok(vals, r.p50_days, 0.5) and _rank_ok(vals, r.p90_days, 0.9)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_heavy_hitters_cover_every_one_percent_owner(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    owners = {}
    rows = runs.overdue_actions(spark, folder).select("action_owner").collect()
    for r in rows:
        owners[r.action_owner] = owners.get(r.action_owner, 0) + 1
    n = len(rows)
    got = {r.action_owner: r.estimated_actions for r in runs.overdue_owner_heavy_hitters(spark, folder).collect()}
    assert {o for o, c in owners.items() if c >= 0.01 * n} <= set(got)
    for owner, est in got.items():
        assert owners[owner] >= 0.009 * n
        assert abs(est - owners[owner]) <= 0.001 * n
