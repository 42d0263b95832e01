"""The scheduled reporting job: build the nine reports for a date and publish them.

Each run writes its reports to tables of its own, ``store/<run_id>/<report>``, so a table never mixes runs.
The manifest (``store/_runs``), to which a run adds one small file at its end, publishes them: readers use
only the newest run that it names for a date.  A stopped run therefore leaves readers on the complete earlier
one, and no file that someone may be reading is ever replaced.  Folders of runs that nobody reads any more can
be removed by housekeeping.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import date_lit
from riskloom.plans import actions as A
from riskloom.plans import controls as C
from riskloom.plans import quality as Q
from riskloom.plans import risks as R
from riskloom.plans import scorecards as S
from riskloom.plans import worklist as W
from riskloom.sources.registers import is_missing, Registers

ReportFn = Callable[[Registers, dt.date], DataFrame]


# The nine published reports, in dashboard order, with the view name each is published under.
REPORTS: dict[str, tuple[str, ReportFn]] = {
    "risk_base": ("vw_RiskBase", R.risk_base_of),
    "control_effectiveness": ("vw_ControlEffectiveness", lambda r, d: C.control_effectiveness(
        r.controls, r.control_tests, R.risk_base_of(r, d), summary=C.summary_of(r))),
    "high_residual_risks": ("vw_HighResidualDataRisks", lambda r, d: R.high_residual_risks(R.risk_base_of(r, d))),
    "overdue_actions": ("vw_OverdueRemediationActions", lambda r, d: A.overdue_actions(r.issues_actions, d)),
    "risk_themes": ("vw_DataRiskThemes", lambda r, d: S.risk_themes(r, d)),
    "executive_summary": ("vw_ExecutiveRiskSummary", lambda r, d: S.executive_summary(r, d)),
    "executive_summary_ranked": ("vw_ExecutiveRiskSummary_Final", lambda r, d: S.executive_summary_ranked(r, d)),
    "data_quality_checks": ("vw_DataQualityChecks", lambda r, d: Q.data_quality_checks(r, d)),
    "attention_items": ("vw_ManagementAttentionItems", lambda r, d: W.attention_items(r, d)),
}

MANIFEST = "_runs"
MANIFEST_SCHEMA = "report_name string, row_count long, run_id string, run_number long, as_of date"


def report_path(store: str, run_id: str, report: str) -> str:
    return f"{store.rstrip('/')}/{run_id}/{report}"


def _write_run(df: DataFrame, path: str, as_of: dt.date, run_id: str) -> DataFrame:
    """Write one report of a run and return it as it is stored."""
    df.withColumns({"as_of": date_lit(as_of), "run_id": F.lit(run_id)}).write.parquet(path)
    return df.sparkSession.read.parquet(path).select(df.columns)


def published_runs(spark: SparkSession, store: str, as_of: dt.date | None = None) -> DataFrame:
    """The manifest rows of each date's newest complete run: report, row count, run and date."""
    try:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store.rstrip('/')}/{MANIFEST}")
    except AnalysisException as error:  # no run has finished yet
        if not is_missing(error):
            raise
        manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    if as_of is not None:
        manifest = manifest.filter(F.col("as_of") == date_lit(as_of))
    newest = manifest.groupBy("as_of").agg(F.max(F.struct("run_number", "run_id")).alias("run")).select("as_of", "run.*")
    return manifest.join(newest, ["as_of", "run_number", "run_id"], "left_semi")


def refresh_reports(spark: SparkSession, registers: Registers, as_of: dt.date, store: str,
                    reports: Sequence[str] | None = None) -> None:
    """Compute the named reports (all nine by default) for ``as_of`` and publish them together."""
    names = list(reports or REPORTS)
    run_id = uuid.uuid4().hex
    counts = []

    def write(name: str, report: DataFrame) -> DataFrame:
        stored = _write_run(report, report_path(store, run_id, name), as_of, run_id)
        counts.append((name, stored.count()))
        return stored

    # The other reports need these two, which join the largest registers: they read them as this run stored them.
    shared = registers
    for name in ("risk_base", "control_effectiveness"):
        if name in names:
            shared = shared.sharing(**{name: write(name, REPORTS[name][1](shared, as_of))})
    # Without the stored control effectiveness, several reports aggregate the test feed: do it once for the run.
    summary = C.test_summary(registers.control_tests)
    if shared.control_effectiveness is None:
        summary.persist(StorageLevel.MEMORY_AND_DISK)
    shared = shared.sharing(control_summary=summary)
    # The executive summary and the worklist trace actions by the same joins.
    traced = S.open_traced_actions(shared, R.risk_base_of(shared, as_of), keep=["action_title", "action_owner", "severity"])
    shared = shared.sharing(traced_actions=traced.persist(StorageLevel.MEMORY_AND_DISK))
    # The ranked summary only re-tiers the executive summary: compute the figures once
    # (one row per unit) and derive both reports from them.
    unit_summary = S.executive_summary(shared, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    prebuilt = {
        "executive_summary": unit_summary,
        "executive_summary_ranked": S.rank_units(unit_summary).select(*S.SUMMARY_COLUMNS),
    }
    try:
        for name in names:
            if getattr(shared, name, None) is None:
                report = prebuilt.get(name)
                write(name, REPORTS[name][1](shared, as_of) if report is None else report)
    finally:
        unit_summary.unpersist()
        traced.unpersist()
        summary.unpersist()
    number = 1 + (published_runs(spark, store, as_of).agg(F.max("run_number")).first()[0] or 0)
    manifest = [(name, rows, run_id, number, as_of) for name, rows in counts]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{store.rstrip('/')}/{MANIFEST}")


def read_report(spark: SparkSession, store: str, report: str, as_of: dt.date | None = None) -> DataFrame:
    """A published report, optionally of one date; tables of other dates and runs are not read.

    Each row carries ``as_of`` and the ``run_id`` that wrote it.  A date that was never published has no rows;
    a report that never was raises LookupError.
    """
    # One row for each date.
    runs = published_runs(spark, store).filter(F.col("report_name") == report).select("as_of", "run_id").collect()
    if not runs:
        raise LookupError(f"{report} has not been published in {store}")
    wanted = [run for run in runs if as_of in (None, run["as_of"])]
    table = spark.read.parquet(*(report_path(store, run["run_id"], report) for run in wanted or runs[:1]))
    return table if wanted else table.limit(0)


def store_counts(spark: SparkSession, store: str, as_of: dt.date | None = None) -> DataFrame:
    """Rows per report and date as readers find them in the store.

    Fails if a table holds other rows than its run wrote.
    """
    runs = published_runs(spark, store, as_of).select("report_name", "as_of", "row_count")
    found = spark.createDataFrame([], "report_name string, as_of date, found long")
    for name in sorted(row[0] for row in runs.select("report_name").distinct().collect()):
        table = read_report(spark, store, name, as_of)
        found = found.unionByName(table.groupBy("as_of").agg(F.count(F.lit(1)).alias("found")).withColumn("report_name", F.lit(name)))
    counted = F.coalesce("found", F.lit(0))
    damaged = F.raise_error(F.concat(F.lit("stored rows are missing or repeated in "), "report_name")).cast("long")
    return runs.join(found, ["report_name", "as_of"], "left").select(
        "report_name", "as_of", F.when(counted == F.col("row_count"), F.col("row_count")).otherwise(damaged).alias("row_count"))
