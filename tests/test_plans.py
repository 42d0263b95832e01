"""Plan shape: built-in expressions only, no cartesian products, filters reach the scan."""

import os

import pytest

from riskloom import runs

HEADLINE = ["risk_base", "control_effectiveness", "risk_themes", "executive_summary_ranked",
            "data_quality_checks", "attention_items", "action_lineage", "test_lineage"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEADLINE)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan, bad


def test_overdue_filter_pushed_into_scan(spark, data_root):
    plan = _plan(runs.overdue_actions(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(due_date), Not(EqualTo(status,Closed))" in plan


def test_only_needed_columns_are_read(spark, data_root):
    plan = _plan(runs.theme_risk_rollup(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<risk_category:string,residual_score:int,risk_status:string>" in plan
