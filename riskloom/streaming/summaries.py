"""Streaming summaries over the test feed and the incident register.

Each job reads newly landed Parquet files as a stream, keeps its running
figures in Spark's state store (durable in the checkpoint folder), and
writes changed figures per micro-batch to an idempotent changelog.  A stop
at any point is recovered by restarting with the same checkpoint: Spark
replays the unfinished batch, and the changelog partition of that batch is
overwritten, so no row is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import policy as P
from riskloom.functions.columns import count_where
from riskloom.plans.controls import TEST_COUNT_COLUMNS, result_counts
from riskloom.plans.history import due_date_alerts, first_alerts
from riskloom.plans.patterns import incident_bursts
from riskloom.sources.schemas import CHANGE_LOG_SCHEMAS, CONTROL_TESTS, INCIDENTS
from riskloom.streaming.changelog import compact_changelog, latest_rows, write_changelog
from riskloom.sources.registers import is_missing

# Rows arriving this long after midnight of their test date are late.
LATENESS_DAYS = 30


def stream_source(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def run_stream(df: DataFrame, checkpoint: str, sink: str, mode: str = "update") -> StreamingQuery:
    """Run until every file that has landed is processed, then stop."""
    query = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, batch_id: write_changelog(batch, batch_id, sink)).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- per-control test summary

def test_summary_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                        max_files: int | None = None) -> StreamingQuery:
    """Keep per-control test counts, failed samples and latest test date current.

    Partial aggregation inside each micro-batch happens before the state
    store, so a control that dominates the feed adds one row per task.
    """
    tests = stream_source(spark, landing, CONTROL_TESTS, max_files)
    summary = tests.groupBy("control_id").agg(
        *result_counts(),
        F.sum(F.coalesce(F.col("failed_samples"), F.lit(0))).cast("long").alias("failed_samples"),
        F.max("test_date").alias("latest_test_date"))
    return run_stream(summary, checkpoint, sink)


TEST_SUMMARY_KEYS, TEST_SUMMARY_VALUES = ["control_id"], [*TEST_COUNT_COLUMNS, "latest_test_date"]


def current_test_summary(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, TEST_SUMMARY_KEYS, TEST_SUMMARY_VALUES)


def compact_test_summary(spark: SparkSession, sink: str) -> int | None:
    """Snapshot the current per-control summary so later reads skip older batches."""
    return compact_changelog(spark, sink, TEST_SUMMARY_KEYS, TEST_SUMMARY_VALUES)


# ---------------------------------------------------------------- incidents per unit

def unit_incident_stream(spark: SparkSession, landing: str, applications: DataFrame, checkpoint: str,
                         sink: str, max_files: int | None = None) -> StreamingQuery:
    """Maintain per-incident row counts, enriched with the unit of the affected application.

    The state is keyed by (unit, incident), so an incident repeated in a
    later batch updates its own entry and is still counted once as an
    incident, while its rows count again.  ``current_unit_incidents`` folds
    the entries into one row per unit.
    """
    incidents = stream_source(spark, landing, INCIDENTS, max_files)
    apps = applications.select("application_id", "business_unit")
    enriched = incidents.join(apps, "application_id", "left")
    per_incident = enriched.groupBy("business_unit", "incident_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("severity").isin(*P.HIGH_INCIDENT_SEVERITIES)).alias("high_rows"),
        count_where(F.col("sla_breached") == 1).alias("sla_rows"))
    return run_stream(per_incident, checkpoint, sink)


INCIDENT_KEYS, INCIDENT_VALUES = ["business_unit", "incident_id"], ["rows", "high_rows", "sla_rows"]


def compact_unit_incidents(spark: SparkSession, sink: str) -> int | None:
    """Snapshot the current per-incident entries so later reads skip older batches."""
    return compact_changelog(spark, sink, INCIDENT_KEYS, INCIDENT_VALUES)


def current_unit_incidents(spark: SparkSession, sink: str) -> DataFrame:
    entries = latest_rows(spark, sink, INCIDENT_KEYS, INCIDENT_VALUES)
    return entries.groupBy("business_unit").agg(
        F.countDistinct("incident_id").alias("total_incidents"),
        F.sum("high_rows").cast("long").alias("high_severity_incidents"),
        F.sum("sla_rows").cast("long").alias("sla_breached_incidents"))


# ---------------------------------------------------------------- bursts of incidents

def incident_burst_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, max_files: int | None = None) -> StreamingQuery:
    """Store incidents as they arrive, for ``current_incident_bursts``.

    An incident that arrives late can join two bursts, so bursts are formed from the stored incidents when they
    are read.  The stream itself keeps no state.
    """
    return run_stream(stream_source(spark, landing, INCIDENTS, max_files), checkpoint, sink)


def current_incident_bursts(spark: SparkSession, sink: str, gap_days: int = 7, min_incidents: int = 3) -> DataFrame:
    return incident_bursts(spark.read.schema(INCIDENTS).parquet(sink), gap_days, min_incidents)


# ---------------------------------------------------------------- current state of remediation actions

def action_register_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                           max_files: int | None = None) -> StreamingQuery:
    """Keep each action's last status and due date, and how often it changed, from its change log.

    A change delivered again, in whatever batch, is dropped by its id.  The last change is the one with
    the latest ``changed_at``, ties to the highest id, so a late older change never replaces a newer one.
    """
    changes = stream_source(spark, landing, CHANGE_LOG_SCHEMAS["action_changes"], max_files).dropDuplicates(["change_id"])
    last = F.max_by(F.struct("status", "due_date", "changed_at"), F.struct("changed_at", "change_id")).alias("last")
    return run_stream(changes.groupBy("action_id").agg(last, F.count(F.lit(1)).alias("changes")).select("action_id", "last.*", "changes"),
                checkpoint, sink)


ACTION_KEYS, ACTION_VALUES = ["action_id"], ["status", "due_date", "changed_at", "changes"]


def current_actions(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ACTION_KEYS, ACTION_VALUES)


def compact_actions(spark: SparkSession, sink: str) -> int | None:
    """Snapshot the current actions so later reads skip older batches."""
    return compact_changelog(spark, sink, ACTION_KEYS, ACTION_VALUES)


# ---------------------------------------------------------------- alerts on due dates

def due_date_alert_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str, max_files: int | None = None) -> StreamingQuery:
    """Keep the alerts of each action whose changes arrive, for ``current_due_date_alerts``.

    The state holds an action's distinct changes, so a late one is put in its place and the action's alerts are
    stored anew.  Those that it disproves are thereby withdrawn, and one that stands is not repeated.
    """
    changes = stream_source(spark, landing, CHANGE_LOG_SCHEMAS["action_changes"], max_files)
    return run_stream(due_date_alerts(changes), checkpoint, sink)


def current_due_date_alerts(spark: SparkSession, sink: str, as_of: dt.date = P.DEFAULT_AS_OF) -> DataFrame:
    """Alerts up to ``as_of``; as time passes, later dates give alerts without new changes."""
    return first_alerts(latest_rows(spark, sink, ["action_id"], ["alerts"]), as_of)


# ---------------------------------------------------------------- weekly results with a lateness allowance

def with_week_and_lateness(tests: DataFrame) -> DataFrame:
    """Monday of the test week, and whether the row arrived after the lateness allowance."""
    deadline = F.col("test_date").cast("timestamp_ntz") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")
    return tests.select(
        F.trunc("test_date", "week").alias("week_start"), "test_result", "loaded_at",
        (F.col("loaded_at") >= deadline).alias("late"))


def weekly_test_results_stream(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                               max_files: int | None = None, complete_to: dt.datetime | None = None) -> StreamingQuery:
    """Weekly on-time results and late-row counts per test week, kept as they arrive.

    A row is on time when it lands within the allowance after its test date;
    only on-time rows feed a week's figures, so late rows are recorded apart
    and never reopen the week.  ``complete_to`` states that everything which
    arrived before that moment has landed.  Once all landed files are read,
    weeks whose allowance had passed by then are emitted with their final
    figures (see ``emit_closed_weeks``); without it no week is closed.
    """
    tests = with_week_and_lateness(stream_source(spark, landing, CONTROL_TESTS, max_files))
    on_time = ~F.col("late")
    r = F.col("test_result")
    weekly = tests.groupBy("week_start").agg(
        count_where(on_time).alias("tests"),
        count_where(on_time & (r == P.RESULT_PASS)).alias("passed"),
        count_where(on_time & (r == P.RESULT_FAIL)).alias("failed"),
        count_where(on_time & (r == P.RESULT_PARTIAL)).alias("partial"),
        count_where(F.col("late")).alias("late_rows"))
    query = run_stream(weekly, checkpoint, sink)
    if complete_to is not None:
        emit_closed_weeks(spark, sink, complete_to)
    return query


WEEKLY_FIGURES = ["tests", "passed", "failed", "partial"]
WEEKLY_COLUMNS = [*WEEKLY_FIGURES, "late_rows"]


def compact_weekly_results(spark: SparkSession, sink: str) -> int | None:
    """Snapshot the current weekly figures so later reads skip older batches."""
    return compact_changelog(spark, sink, ["week_start"], WEEKLY_COLUMNS)


def current_weekly_results(spark: SparkSession, sink: str) -> DataFrame:
    """Every week so far: closed ones with the figures they were emitted with, others as they stand."""
    weeks = latest_rows(spark, sink, ["week_start"], WEEKLY_COLUMNS)
    closed = emitted_weeks(spark, sink).select("week_start", F.struct(*WEEKLY_FIGURES).alias("final"))
    return weeks.join(closed, "week_start", "left").select(
        "week_start", *[F.coalesce(f"final.{c}", c).alias(c) for c in WEEKLY_FIGURES], "late_rows")


def emit_closed_weeks(spark: SparkSession, sink: str, complete_to: dt.datetime) -> None:
    """Emit the weeks whose lateness allowance had passed by ``complete_to``, each once.

    They are stored under that moment with dynamic overwrite, so a run that
    was stopped here and is repeated emits the same rows again in their place.
    """
    closes = (F.col("week_start") + F.lit(7 + LATENESS_DAYS)).cast("timestamp_ntz")
    closed = (latest_rows(spark, sink, ["week_start"], WEEKLY_COLUMNS).select("week_start", *WEEKLY_FIGURES)
              .filter(closes <= F.lit(complete_to.isoformat(sep=" ")).cast("timestamp_ntz"))
              .join(emitted_weeks(spark, sink), "week_start", "left_anti"))
    (closed.withColumn("complete_to", F.lit(complete_to.strftime("%Y%m%dT%H%M%S%f"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("complete_to").parquet(f"{sink}_closed"))


def emitted_weeks(spark: SparkSession, sink: str) -> DataFrame:
    """Weeks emitted as final, with the figures they were closed with."""
    schema = "week_start date, " + ", ".join(f"{c} long" for c in WEEKLY_FIGURES)
    try:
        return spark.read.schema(schema).parquet(f"{sink}_closed")
    except AnalysisException as error:  # nothing emitted yet
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


WEEKLY_TEST_RESULTS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('week', test_date) AS DATE) AS week_start, test_result,
         loaded_at >= CAST(test_date AS TIMESTAMP) + INTERVAL 30 DAY AS late
  FROM control_tests)
SELECT week_start,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS tests,
       CAST(count(*) FILTER (WHERE NOT late AND test_result = 'Pass') AS BIGINT) AS passed,
       CAST(count(*) FILTER (WHERE NOT late AND test_result = 'Fail') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE NOT late AND test_result = 'Partial') AS BIGINT) AS partial,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM t GROUP BY week_start"""
