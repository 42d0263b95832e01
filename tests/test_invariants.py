"""Invariants: round trips through CSV, independence from partitioning, and row-count laws."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import norm_rows
from riskloom.plans import scorecards as S
from riskloom.plans import worklist as W
from riskloom.plans.actions import action_lineage, overdue_actions
from riskloom.plans.controls import control_effectiveness
from riskloom.plans.risks import high_residual_risks, risk_base
from riskloom.sources.registers import Registers, load_registers
from riskloom.sources.schemas import REGISTER_NAMES


def _rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def _empty_as_null(df):
    """In CSV an empty field reads as NULL whether quoted or not, so compare on that footing."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def test_csv_round_trip_gives_the_same_reports(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    parquet = Registers(**{n: _empty_as_null(df) for n, df in load_registers(spark, folder).items()})
    for name, df in parquet.items():
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(scratch, f"{name}.csv")))
    csv = load_registers(spark, scratch, fmt="csv")
    for name, df in parquet.items():
        assert _rows(getattr(csv, name)) == _rows(df), name
    assert _rows(S.executive_summary_ranked(csv)) == _rows(S.executive_summary_ranked(parquet))


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "odd")
    regs = load_registers(spark, folder)
    shuffled = Registers(**{n: df.repartition(7, F.rand(3)) for n, df in regs.items()})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(S.executive_summary_ranked(shuffled)), _rows(W.attention_items(shuffled)),
               _rows(S.risk_themes(shuffled))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    many = [_rows(S.executive_summary_ranked(regs)), _rows(W.attention_items(regs)), _rows(S.risk_themes(regs))]
    assert few == many


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_row_count_laws(spark, data_root, dataset):
    regs = load_registers(spark, os.path.join(data_root, dataset))
    base = risk_base(regs.risks, regs.applications)
    # Application ids are unique, so enrichment keeps one row per risk row.
    assert base.count() == regs.risks.count()
    ce = control_effectiveness(regs.controls, regs.control_tests, base)
    weak = ce.filter(F.col("control_effectiveness") != "Effective").count()
    overdue = overdue_actions(regs.issues_actions)
    lineage = action_lineage(regs.issues_actions, base, regs.controls, regs.control_tests, regs.incidents,
                             regs.applications)
    assert lineage.select("action_id").distinct().count() == regs.issues_actions.select("action_id").distinct().count()
    traced_overdue = lineage.join(overdue.select("action_id").distinct(), "action_id", "left_semi").filter(
        (F.col("status") != "Closed") & (F.col("due_date") < F.lit("2026-06-01").cast("date")))
    items = W.attention_items(regs)
    counts = {r.item_type: r["count"] for r in items.groupBy("item_type").count().collect()}
    assert counts.get("High Residual Risk", 0) == high_residual_risks(base).count()
    assert counts.get("Weak / Ineffective Control", 0) == weak
    if regs.issues_actions.count() == regs.issues_actions.select("action_id").distinct().count():
        assert counts.get("Overdue Remediation", 0) == traced_overdue.count()
    # Every open action is attributed to exactly one spine unit (the fallback included).
    summary = S.executive_summary(regs)
    unit_total = summary.agg(F.sum("open_actions")).first()[0]
    traced_open = lineage.filter(F.col("status") != "Closed").select("action_id", "business_unit").distinct()
    on_spine = traced_open.join(summary.select("business_unit"), "business_unit", "left_semi")
    assert unit_total == on_spine.count()


def test_registers_are_the_six(spark, data_root):
    regs = load_registers(spark, os.path.join(data_root, "sf0.001"))
    assert [n for n, _ in regs.items()] == list(REGISTER_NAMES)
