"""Writing jobs: per-date partition replacement, views, backfill reruns and register intake."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, counting_reads, day, registers
from riskloom.jobs.backfill import backfill_summary, month_ends
from riskloom.jobs.export import REPORTS, read_report, refresh_reports, store_counts
from riskloom.jobs.views import publish_report_views, publish_store_views, view_row_counts
from riskloom.plans.scorecards import executive_summary_ranked
from riskloom.sources.intake import register_intake
from riskloom.sources.registers import MissingColumnError, Registers, read_register


def _sample(spark, overdue_days=5):
    return registers(
        spark,
        applications=[{"application_id": "APP1", "application_name": "Ledger", "business_unit": "Retail",
                       "criticality": "Critical"}],
        risks=[{"risk_id": "R1", "application_id": "APP1", "risk_status": "Open", "residual_score": 21,
                "risk_category": "Access", "identified_date": day(-40)}],
        controls=[{"control_id": "C1", "risk_id": "R1", "control_name": "Review"}],
        issues_actions=[{"action_id": "A1", "source_type": "Risk", "linked_record_id": "R1", "status": "Open",
                         "due_date": day(-overdue_days), "action_title": "Fix"}])


def test_refresh_replaces_only_its_date(spark, scratch):
    may = dt.date(2026, 5, 1)
    refresh_reports(spark, _sample(spark), may, scratch)
    refresh_reports(spark, _sample(spark), AS_OF, scratch)
    before_may = sorted(tuple(r) for r in read_report(spark, scratch, "overdue_actions", may).collect())
    refresh_reports(spark, _sample(spark, overdue_days=50), AS_OF, scratch)
    after_may = sorted(tuple(r) for r in read_report(spark, scratch, "overdue_actions", may).collect())
    assert before_may == after_may
    june = read_report(spark, scratch, "overdue_actions", AS_OF).collect()
    assert [r.days_overdue for r in june] == [50]
    counts = {(r.report_name, r.as_of): r.row_count for r in store_counts(spark, scratch).collect()}
    assert len(counts) == 18 and counts[("overdue_actions", AS_OF)] == 1
    assert counts[("data_quality_checks", may)] == 5
    # A rerun whose report comes out empty leaves no rows of the earlier run behind.
    refresh_reports(spark, _sample(spark, overdue_days=-5), AS_OF, scratch)
    assert read_report(spark, scratch, "overdue_actions", AS_OF).count() == 0
    assert read_report(spark, scratch, "overdue_actions", may).count() == len(before_may)
    counts = {(r.report_name, r.as_of): r.row_count for r in store_counts(spark, scratch).collect()}
    assert counts[("overdue_actions", AS_OF)] == 0 and counts[("risk_base", AS_OF)] == 1


def test_a_refresh_traces_actions_once_and_stores_the_live_reports(spark, scratch):
    may, at = dt.date(2026, 5, 1), dt.datetime(2026, 4, 1)
    links = [("Risk", "R1", "Open"), ("Control Test", "7", "Open"), ("Incident PIR", "I1", "Overdue"), (None, "R1", "Open"), ("Risk", "R1", None), ("Risk", "R1", "Closed")]
    regs = registers(
        spark,
        applications=[{"application_id": "APP1", "application_name": "Ledger", "business_unit": "Retail", "criticality": "Critical"}],
        risks=[{"risk_id": "R1", "application_id": "APP1", "risk_status": "Open", "residual_score": 21, "risk_category": "Access", "identified_date": day(-90)}] * 2,
        controls=[{"control_id": c, "risk_id": r, "control_name": "Review"} for c, r in (("C1", "R1"), ("C2", None))],
        control_tests=[{"test_id": i, "control_id": "C1", "test_result": "Fail", "test_date": at.date(), "loaded_at": at} for i in (7, 8)],
        incidents=[{"incident_id": "I1", "application_id": "APP1", "severity": "High", "opened_at": at}],
        issues_actions=[{"action_id": f"A{i}", "source_type": source, "linked_record_id": link, "status": status, "due_date": day(-40 - i),
                         "action_title": "Fix"} for i, (source, link, status) in enumerate(links)])
    tests, read = counting_reads(regs.control_tests, "control_id")
    refresh_reports(spark, Registers(**{**dict(regs.items()), "control_tests": tests}), may, scratch)
    assert read.value == 2 * 2  # for the figures per control, and to trace actions
    for name, (_, build) in REPORTS.items():
        live = build(regs, may)
        stored = read_report(spark, scratch, name, may).select(live.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, live.collect())) != [], name


def test_a_stopped_run_leaves_readers_on_the_complete_one(spark, scratch):
    refresh_reports(spark, _sample(spark), AS_OF, scratch)
    regs = _sample(spark, overdue_days=50)
    stopped = F.when(F.col("action_id") == "A1", F.raise_error(F.lit("run stopped"))).otherwise(F.col("action_id"))
    broken = Registers(**{**dict(regs.items()), "issues_actions": regs.issues_actions.withColumn("action_id", stopped)})
    with pytest.raises(Exception, match="run stopped"):
        refresh_reports(spark, broken, AS_OF, scratch)
    assert len({read_report(spark, scratch, name, AS_OF).first()["run_id"] for name in ("risk_base", "overdue_actions")}) == 1
    assert read_report(spark, scratch, "risk_base").count() == 1
    # A repeated run has tables of its own, so each table has every row once, however it is read.
    refresh_reports(spark, regs, AS_OF, scratch)
    tables = [os.path.join(scratch, run, "risk_base") for run in os.listdir(scratch) if run != "_runs"]
    assert [spark.read.parquet(table).count() for table in tables if os.path.exists(os.path.join(table, "_SUCCESS"))] == [1, 1, 1]
    # Rows lost from a stored table are an error, not a smaller count.
    run_id = read_report(spark, scratch, "risk_base").first()["run_id"]
    read_report(spark, scratch, "risk_base").limit(0).write.mode("overwrite").parquet(os.path.join(scratch, run_id, "risk_base"))
    with pytest.raises(Exception, match="missing or repeated in risk_base"):
        store_counts(spark, scratch, AS_OF).collect()


def test_views_are_queryable_and_replaced(spark):
    names = publish_report_views(spark, _sample(spark), AS_OF)
    assert names == [v for v, _ in REPORTS.values()]
    assert spark.sql("SELECT residual_rating FROM vw_RiskBase").first()[0] == "Critical"
    publish_report_views(spark, registers(spark), AS_OF)
    counts = {r.view_name: r.row_count for r in view_row_counts(spark, names).collect()}
    assert counts["vw_RiskBase"] == 0 and counts["vw_DataQualityChecks"] == 5


def test_month_ends():
    assert month_ends(dt.date(2025, 1, 31), dt.date(2025, 4, 29)) == [
        dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 3, 31)]


def test_backfill_matches_single_date_and_reruns_one_month(spark, scratch):
    regs = _sample(spark, overdue_days=45)
    start, end = dt.date(2026, 3, 31), dt.date(2026, 5, 31)
    rows = backfill_summary(spark, regs, start, end, scratch).collect()
    for d in month_ends(start, end):
        single = {r.business_unit: (r.risk_exposure_score, r.executive_rag, r.overdue_actions)
                  for r in executive_summary_ranked(regs, d).collect()}
        dated = {r.business_unit: (r.risk_exposure_score, r.executive_rag, r.overdue_actions)
                 for r in rows if r.as_of == d}
        assert dated == single, d
    backfill_summary(spark, regs, dt.date(2026, 4, 30), dt.date(2026, 4, 30), scratch)
    stored = spark.read.parquet(scratch).groupBy("as_of").count().collect()
    assert sorted(r.as_of for r in stored) == month_ends(start, end)


def test_intake_quarantines_unreadable_csv_rows(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    # Made-up register rows: a blank key, a score that is not a number, a bad date and a repeated row.
    header = ("risk_id,application_id,risk_category,risk_title,risk_owner,inherent_likelihood,inherent_impact,"
              "inherent_score,residual_score,risk_status,identified_date,target_treatment_date,extra")
    lines = [header,
             "R1,APP1,Access,t,A,1,2,10,5,Open,2026-01-01,2026-07-01,x",
             "R1,APP1,Access,t,A,1,2,10,5,Open,2026-01-01,2026-07-01,x",
             "  ,APP1,Access,t,A,1,2,10,5,Open,2026-01-01,2026-07-01,x",
             "R3,APP1,Access,t,A,1,2,ten,5,Open,2026-01-01,2026-07-01,x",
             "R4,APP1,Access,t,A,1,2,10,5,Open,2026-13-45,,x"]
    with open(os.path.join(folder, "risks.csv"), "w") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    spark.createDataFrame([("APP1", "n", "U", "High", None, None, None, "Public", "Tier 1")],
                          "application_id string, application_name string, business_unit string, "
                          "criticality string, business_owner string, technology_owner string, "
                          "hosting_model string, data_sensitivity string, tier string"
                          ).write.option("header", True).csv(os.path.join(folder, "applications.csv"))
    from riskloom.sources.intake import intake_register

    out = os.path.join(scratch, "out")
    row = intake_register(spark, folder, "risks", out, fmt="csv").first()
    assert (row.rows_read, row.rows_written, row.rows_quarantined, row.repeated_rows, row.repeated_keys) == \
        (5, 2, 3, 1, 1)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/quarantine/risks").collect())
    assert reasons == ["blank risk_id", "unreadable identified_date as date", "unreadable inherent_score as int"]
    typed = spark.read.parquet(f"{out}/registers/risks")
    assert dict(typed.dtypes)["inherent_score"] == "int" and typed.count() == 2
    apps = read_register(spark, folder, "applications", fmt="csv")
    assert apps.first().technology_owner is None


def test_intake_fails_when_a_column_is_missing(spark, scratch):
    folder = os.path.join(scratch, "in")
    spark.createDataFrame([("A1", "x")], "application_id string, application_name string").write.parquet(
        os.path.join(folder, "applications.parquet"))
    with pytest.raises(MissingColumnError):
        register_intake(spark, folder, os.path.join(scratch, "out"))


def test_views_over_the_stored_reports(spark, scratch):
    regs = _sample(spark)
    refresh_reports(spark, regs, AS_OF, scratch)
    names = publish_store_views(spark, scratch, AS_OF, shared=True)
    assert names[0] == "global_temp.vw_RiskBase"
    stored = spark.sql("SELECT * FROM global_temp.vw_OverdueRemediationActions")
    assert stored.columns == REPORTS["overdue_actions"][1](regs, AS_OF).columns
    counts = {r.view_name: r.row_count for r in view_row_counts(spark, names).collect()}
    assert counts["global_temp.vw_DataQualityChecks"] == 5 and counts["global_temp.vw_RiskBase"] == 1
