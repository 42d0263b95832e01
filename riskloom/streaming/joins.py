"""Incidents joined with failed control tests while both arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import policy as P
from riskloom.functions.columns import days_between
from riskloom.sources.schemas import CONTROL_TESTS, INCIDENTS
from riskloom.streaming.summaries import run_stream, stream_source

PAIR_SCHEMA = "incident_id string, application_id string, severity string, opened_at timestamp_ntz, test_id long, test_date date"


def incidents_with_failed_tests(tests: DataFrame, incidents: DataFrame, controls: DataFrame, risks: DataFrame,
                                window_days: int = 90, disorder_days: int = 7) -> DataFrame:
    """(incident, failed test) pairs where the test was known before the incident began on the same application.

    The test lies 1 to ``window_days`` days before the incident.  Tables and streams can be given; of streams, rows
    may arrive up to ``disorder_days`` later than newer ones.  As a test is never loaded before it was made, one
    that was loaded earlier than the window can't match any more and leaves the state.
    """
    owners = (controls.select("control_id", "risk_id").join(risks.select("risk_id", "application_id"), "risk_id")
              .filter("application_id IS NOT NULL").select("control_id", F.col("application_id").alias("tested_application")).distinct())
    failed = tests.filter(F.col("test_result") == P.RESULT_FAIL).select("test_id", "control_id", "test_date", "loaded_at", F.col("loaded_at").cast("timestamp").alias("loaded"))
    failed = failed.withWatermark("loaded", f"{disorder_days} days").join(owners, "control_id")
    began = incidents.select("incident_id", "application_id", "severity", "opened_at", F.col("opened_at").cast("timestamp").alias("began"))
    began = began.withWatermark("began", f"{disorder_days} days")
    # The range on the event times, a day wider than the exact rule, tells Spark how long to keep rows.
    kept = F.expr(f"loaded BETWEEN began - INTERVAL {window_days + 2} DAYS AND began + INTERVAL 1 DAY")
    ago = days_between("test_date", F.col("opened_at").cast("date"))
    rule = (F.col("application_id") == F.col("tested_application")) & kept & (F.col("loaded_at") < F.col("opened_at")) & ago.between(1, window_days)
    return began.join(failed, rule).select("incident_id", "application_id", "severity", "opened_at", "test_id", "test_date")


def flag_incidents(pairs: DataFrame) -> DataFrame:
    """One row for each incident: its failed tests, each once, and the last of them."""
    last = F.max(F.struct("test_date", "test_id")).alias("last")
    return pairs.groupBy("incident_id", "application_id", "severity", "opened_at").agg(F.countDistinct("test_id").alias("failed_tests"), last).select(
        "incident_id", "application_id", "severity", "opened_at", "failed_tests", F.col("last.test_id").alias("last_test_id"), F.col("last.test_date").alias("last_test_date"))


def failed_test_incident_stream(spark: SparkSession, tests_landing: str, incidents_landing: str, controls: DataFrame, risks: DataFrame,
                                checkpoint: str, sink: str, max_files: int | None = None, disorder_days: int = 7) -> StreamingQuery:
    """Pair incidents with the failed tests known before them, as both arrive, for ``current_flagged_incidents``."""
    tests, incidents = stream_source(spark, tests_landing, CONTROL_TESTS, max_files), stream_source(spark, incidents_landing, INCIDENTS, max_files)
    return run_stream(incidents_with_failed_tests(tests, incidents, controls, risks, disorder_days=disorder_days), checkpoint, sink, "append")


def current_flagged_incidents(spark: SparkSession, sink: str) -> DataFrame:
    return flag_incidents(spark.read.schema(PAIR_SCHEMA).parquet(sink))
