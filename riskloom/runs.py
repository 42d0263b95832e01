"""Entry points: each report as ``fn(spark, data_dir, ...)``.

``data_dir`` holds the six registers as ``<table>.parquet``.  Each function
reads them with their declared schemas and returns the report as a lazy
DataFrame; nothing is collected to the driver.  ``as_of`` defaults to the
fixed reporting date so that repeated runs agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import date_lit
from riskloom.plans import actions as A
from riskloom.plans import assurance as AS
from riskloom.plans import controls as C
from riskloom.plans import dashboard as D
from riskloom.plans import estimates as E
from riskloom.plans import history as H
from riskloom.plans import patterns as PT
from riskloom.plans import profiles as PR
from riskloom.plans import quality as Q
from riskloom.plans import risks as R
from riskloom.plans import scorecards as S
from riskloom.plans import worklist as W
from riskloom.sources.registers import load_registers, read_register

AsOf = dt.date


def _regs(spark: SparkSession, data_dir: str):
    return load_registers(spark, data_dir)


def _base(spark, data_dir, as_of=P.DEFAULT_AS_OF):
    r = _regs(spark, data_dir)
    return r, R.risk_base(r.risks, r.applications, as_of)


# ---------------------------------------------------------------- the nine reports

def risk_base(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return _base(spark, data_dir, as_of)[1]


def control_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return C.control_effectiveness(r.controls, r.control_tests, base)


def high_residual_risks(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return R.high_residual_risks(_base(spark, data_dir, as_of)[1])


def overdue_actions(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return A.overdue_actions(_regs(spark, data_dir).issues_actions, as_of)


def risk_themes(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return S.risk_themes(_regs(spark, data_dir), as_of)


def executive_summary(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return S.executive_summary(_regs(spark, data_dir), as_of)


def executive_summary_ranked(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return S.executive_summary_ranked(_regs(spark, data_dir), as_of)


def data_quality_checks(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return Q.data_quality_checks(_regs(spark, data_dir), as_of)


def attention_items(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return W.attention_items(_regs(spark, data_dir), as_of)


# ---------------------------------------------------------------- building blocks as reports

def test_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.test_summary(_regs(spark, data_dir).control_tests)


def theme_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.theme_risk_rollup(_regs(spark, data_dir).risks)


def theme_control_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.theme_control_rollup(_regs(spark, data_dir))


def theme_action_rollup(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    r = _regs(spark, data_dir)
    return S.theme_action_rollup(r.issues_actions, r.risks, as_of)


def unit_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unit_risk_rollup(_base(spark, data_dir)[1])


def unit_control_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return S.unit_control_rollup(r, base=base)


def unit_incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return S.incident_rollup(r.incidents, r.applications)


def unit_action_rollup(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    r, base = _base(spark, data_dir)
    return S.unit_action_rollup(r, as_of, base)


def unit_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unit_spine(_regs(spark, data_dir).applications)


def risk_linked_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return A.risk_linked_actions(r.issues_actions, base)


def uncovered_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return R.uncovered_risks(base, r.controls)


def action_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return A.action_lineage(r.issues_actions, base, r.controls, r.control_tests, r.incidents, r.applications)


def action_lineage_by_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action lineage that also follows links which name a control instead of one of its tests."""
    r, base = _base(spark, data_dir)
    return A.action_lineage(r.issues_actions, base, r.controls, r.control_tests, r.incidents, r.applications, by_control=True)


def test_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return C.test_lineage(r.control_tests, r.controls, base)


def incident_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    apps = r.applications.select("application_id", "application_name", "business_unit", "criticality")
    return r.incidents.join(apps, "application_id", "left").select(
        "incident_id", "application_id", "severity", "sla_breached", "opened_at",
        "application_name", "business_unit", "criticality")


def treatment_overdue_risks(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return R.treatment_overdue_risks(_base(spark, data_dir, as_of)[1], as_of)


# ---------------------------------------------------------------- ordered views

def top_risks(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return D.top_risks(_base(spark, data_dir, as_of)[1])


def top_failing_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_failing_controls(control_effectiveness(spark, data_dir))


def top_attention_items(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return D.top_attention_items(attention_items(spark, data_dir, as_of))


def overdue_actions_by_ageing(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return D.overdue_actions_by_ageing(overdue_actions(spark, data_dir, as_of))


def dashboard_sort_orders(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    r, base = _base(spark, data_dir, as_of)
    return D.dashboard_sort_orders(R.high_residual_risks(base), S.risk_themes(r, as_of),
                                   S.executive_summary_ranked(r, as_of), Q.data_quality_checks(r, as_of))


# ---------------------------------------------------------------- data quality

def blank_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.blank_value_profile(_regs(spark, data_dir))


def score_consistency_checks(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return R.score_consistency_checks(_regs(spark, data_dir).risks, as_of)


def action_status_mismatch(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return A.action_status_mismatch(_regs(spark, data_dir).issues_actions, as_of)


def referential_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.referential_integrity_checks(_regs(spark, data_dir))


def orphan_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.orphan_link_report(_regs(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_key_report(_regs(spark, data_dir))


# ---------------------------------------------------------------- drill-downs and variants

def theme_unit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.theme_unit_matrix(_base(spark, data_dir)[1])


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_matrix(_regs(spark, data_dir).risks)


def remediation_by_due_month(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return A.remediation_by_due_month(_regs(spark, data_dir).issues_actions, as_of)


def ageing_band_summary(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return A.ageing_band_summary(overdue_actions(spark, data_dir, as_of))


def effectiveness_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.effectiveness_by_unit(control_effectiveness(spark, data_dir))


def monthly_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.monthly_test_results(_regs(spark, data_dir).control_tests)


def control_testing_currency(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    r, base = _base(spark, data_dir, as_of)
    tests = r.control_tests.filter(F.col("test_date") <= date_lit(as_of))
    return C.control_testing_currency(r.controls, C.test_summary(tests), base, as_of)


def key_control_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return C.key_control_coverage(base, C.control_effectiveness(r.controls, r.control_tests, base))


def control_effectiveness_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.control_effectiveness_by_quarter(_regs(spark, data_dir).control_tests)


def control_effectiveness_distinct_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    r, base = _base(spark, data_dir)
    return C.control_effectiveness_distinct_tests(r.controls, r.control_tests, base)


def application_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.application_risk_profile(_regs(spark, data_dir))


def attention_by_unit(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return W.attention_by_unit(attention_items(spark, data_dir, as_of))


def owner_workload(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return W.owner_workload(attention_items(spark, data_dir, as_of))


def executive_summary_policy(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF,
                             policy: P.Policy = P.DEFAULT_POLICY) -> DataFrame:
    return S.executive_summary_policy(_regs(spark, data_dir), as_of, policy)


def executive_summary_folded(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return S.executive_summary_folded(_regs(spark, data_dir), as_of)


def rag_change_report(spark: SparkSession, data_dir: str, prev_as_of: AsOf = dt.date(2026, 3, 1),
                      as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return S.rag_change_report(_regs(spark, data_dir), prev_as_of, as_of)


# ---------------------------------------------------------------- history and assurance

def action_closure_lag(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return H.action_closure_lag(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir), as_of)


def action_due_date_slippage(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return H.action_due_date_slippage(read_register(spark, data_dir, "action_changes"), as_of)


def open_actions_at_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.open_actions_at_incident(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir))


def action_closure_survival(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return H.action_closure_survival(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir).issues_actions, as_of)


def repeat_findings(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return H.repeat_findings(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir), as_of)


def action_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.action_log_reconciliation(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir).issues_actions)


def incident_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PT.incident_bursts(_regs(spark, data_dir).incidents)


def incident_state_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.incident_state_paths(read_register(spark, data_dir, "incident_changes"))


def incident_resolution_trend(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return H.incident_resolution_trend(_regs(spark, data_dir).incidents, read_register(spark, data_dir, "incident_changes"), as_of)


def failure_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return AS.failure_rate_shifts(r.control_tests, r.controls, r.risks)


def controls_failing_together(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return PT.controls_failing_together(r.control_tests, r.controls, r.risks)


def retest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return AS.retest_sample(r.control_tests, r.controls, r.risks)


def exposure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.exposure_subtotals(_base(spark, data_dir)[1])


def control_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return AS.control_failure_streaks(_regs(spark, data_dir).control_tests)


def incidents_after_failed_tests(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF, window_days: int = 90) -> DataFrame:
    r = _regs(spark, data_dir)
    return AS.incidents_after_failed_tests(r.control_tests, r.controls, r.risks, r.incidents, as_of, window_days)


def test_independence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return AS.test_independence_conflicts(r.control_tests, r.controls, r.risks)


# ---------------------------------------------------------------- estimates

def approx_unit_distinct_counts(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return E.approx_unit_distinct_counts(_regs(spark, data_dir), as_of)


def residual_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.residual_score_quantiles(_regs(spark, data_dir).risks)


def days_overdue_quantiles(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return E.days_overdue_quantiles(_regs(spark, data_dir).issues_actions, as_of)


def overdue_owner_heavy_hitters(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    return E.overdue_owner_heavy_hitters(_regs(spark, data_dir).issues_actions, as_of)


# ---------------------------------------------------------------- models

def control_failure_model(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    from riskloom.plans.models import control_failure_model as model

    return model(_regs(spark, data_dir), as_of)


def exposure_threshold_calibration(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    from riskloom.plans.models import exposure_threshold_calibration as calibrate

    return calibrate(_regs(spark, data_dir), as_of)


def late_action_model(spark: SparkSession, data_dir: str, as_of: AsOf = dt.date(2026, 3, 1), horizon_days: int = 90) -> DataFrame:
    """The chance that each open action due within the horizon misses its due date."""
    from riskloom.plans.models import late_action_model as model

    return model(read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir).issues_actions, as_of, horizon_days)


# ---------------------------------------------------------------- jobs that write tables

def risk_dossiers(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per open high residual risk and return the documents."""
    from riskloom.plans import dossiers
    from riskloom.session import run_folder

    return dossiers.write_dossiers(dossiers.risk_dossiers(_regs(spark, data_dir), as_of), out_dir or run_folder(spark, "risk_dossiers"))


def action_backlog_history(spark: SparkSession, data_dir: str, start: AsOf = dt.date(2025, 1, 31),
                           end: AsOf = dt.date(2026, 5, 31), store: str | None = None) -> DataFrame:
    """Store the remediation backlog per business unit at every month end from ``start`` to ``end``."""
    from riskloom.jobs.backfill import backfill_backlog
    from riskloom.session import run_folder

    store = store or run_folder(spark, "backlog_history")
    return backfill_backlog(spark, read_register(spark, data_dir, "action_changes"), _regs(spark, data_dir), start, end, store)


def register_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Intake the six registers into typed tables and a quarantine under ``out_dir``."""
    from riskloom.session import run_folder
    from riskloom.sources.intake import register_intake as intake

    return intake(spark, data_dir, out_dir or run_folder(spark, "register_intake"), fmt)


def shareable_registers(spark: SparkSession, data_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Copy the registers with pseudonyms in place of people's names, so that the data can be shared.

    Copies made with the same ``secret`` have the same pseudonyms.  Without one, a random secret is used
    and forgotten, and no later copy can be matched with this one.
    """
    from secrets import token_hex

    from riskloom.jobs.sharing import share_registers
    from riskloom.session import run_folder

    if secret is None:
        secret = token_hex(32)
    return share_registers(spark, data_dir, out_dir or run_folder(spark, "shareable_registers"), secret)


def risk_reporting_refresh(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF,
                           store: str | None = None) -> DataFrame:
    """Build and store the nine reports for ``as_of``; one row count per report."""
    from riskloom.jobs.export import refresh_reports, store_counts
    from riskloom.session import run_folder

    store = store or run_folder(spark, "report_store")
    refresh_reports(spark, _regs(spark, data_dir), as_of, store)
    return store_counts(spark, store, as_of)


def report_views(spark: SparkSession, data_dir: str, as_of: AsOf = P.DEFAULT_AS_OF) -> DataFrame:
    """Publish the nine reports as named views; one row count per view."""
    from riskloom.jobs.views import publish_report_views, view_row_counts

    return view_row_counts(spark, publish_report_views(spark, _regs(spark, data_dir), as_of))


def as_of_backfill(spark: SparkSession, data_dir: str, start: AsOf = dt.date(2025, 1, 31),
                   end: AsOf = dt.date(2026, 5, 31), store: str | None = None) -> DataFrame:
    """Store the ranked executive summary at every month end from ``start`` to ``end``."""
    from riskloom.jobs.backfill import backfill_summary
    from riskloom.session import run_folder

    store = store or run_folder(spark, "summary_backfill")
    return backfill_summary(spark, _regs(spark, data_dir), start, end, store)
