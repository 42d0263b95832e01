"""Streaming jobs give the batch answer whatever the batch sizes and restarts."""

import datetime as dt
import os

from builders import frame
from pyspark.sql import functions as F

from riskloom.plans import controls as C
from riskloom.plans.scorecards import incident_rollup
from riskloom.streaming import incremental as I
from riskloom.streaming import joins
from riskloom.streaming import summaries as S


def _tests(spark):
    base = dt.datetime(2025, 1, 6, 9, 0)
    rows = []
    for i in range(60):
        test_day = (base + dt.timedelta(days=i)).date()
        lag = 45 if i % 7 == 0 else 1  # every seventh row lands after the 30-day allowance
        rows.append({"test_id": i, "control_id": None if i % 11 == 0 else f"C{i % 3}",
                     "test_result": ["Pass", "Fail", "Partial", "pass", None][i % 5],
                     "failed_samples": i % 4 or None, "test_date": test_day,
                     "loaded_at": base + dt.timedelta(days=i + lag)})
    rows.append(dict(rows[5]))  # a row delivered twice
    return frame(spark, "control_tests", rows)


def _land(df, landing, pieces):
    ordered = df.orderBy("loaded_at").collect()
    size = -(-len(ordered) // pieces)
    for k in range(pieces):
        chunk = ordered[k * size:(k + 1) * size]
        if chunk:
            df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_summary_stream_survives_restart(spark, scratch):
    tests = _tests(spark)
    landing, ck, sink = (os.path.join(scratch, p) for p in ("landing", "ck", "sink"))
    _land(tests.filter(F.col("test_id") < 30), landing, 3)
    S.test_summary_stream(spark, landing, ck, sink, max_files=1)
    _land(tests.filter(F.col("test_id") >= 30), landing, 4)
    S.test_summary_stream(spark, landing, ck, sink, max_files=2)
    S.test_summary_stream(spark, landing, ck, sink)  # nothing new: no change
    assert _sorted(S.current_test_summary(spark, sink)) == _sorted(C.test_summary(tests))


def test_weekly_stream_emits_each_week_once_with_final_figures(spark, scratch):
    """Files of one period are read one by one, with a restart between periods."""
    tests = _tests(spark)
    landing, ck, sink = (os.path.join(scratch, p) for p in ("landing", "ck", "sink"))
    weekly = S.with_week_and_lateness(tests)
    on_time = ~F.col("late")
    expected = weekly.groupBy("week_start").agg(
        F.count_if(on_time).cast("long").alias("tests"),
        F.count_if(on_time & (F.col("test_result") == "Pass")).cast("long").alias("passed"),
        F.count_if(on_time & (F.col("test_result") == "Fail")).cast("long").alias("failed"),
        F.count_if(on_time & (F.col("test_result") == "Partial")).cast("long").alias("partial"),
        F.count_if(F.col("late")).cast("long").alias("late_rows"))
    final = {r.week_start: (r.tests, r.passed, r.failed, r.partial) for r in expected.collect()}
    edges = [dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 20), dt.datetime(2025, 3, 20), dt.datetime(2026, 1, 1)]
    for start, end in zip(edges, edges[1:]):
        period = tests.filter((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))
        for half in (1, 0):  # the later rows of a week can lie in the file read first
            part = period.filter(F.col("test_id") % 2 == half).coalesce(1)
            part.write.mode("append").parquet(landing)
        S.weekly_test_results_stream(spark, landing, ck, sink, max_files=1, complete_to=end)
        S.weekly_test_results_stream(spark, landing, ck, sink, max_files=1, complete_to=end)
        emitted = S.emitted_weeks(spark, sink).collect()
        due = {w for w in final if dt.datetime.combine(w, dt.time()) + dt.timedelta(days=37) <= end}
        assert sorted(r.week_start for r in emitted) == sorted(due)
        assert all((r.tests, r.passed, r.failed, r.partial) == final[r.week_start] for r in emitted)
    assert _sorted(S.current_weekly_results(spark, sink)) == _sorted(expected)
    S.compact_weekly_results(spark, sink)
    assert _sorted(S.current_weekly_results(spark, sink)) == _sorted(expected)


def test_incident_stream_counts_repeats_once(spark, scratch):
    apps = frame(spark, "applications", [{"application_id": "A1", "business_unit": "U"}])
    t0 = dt.datetime(2025, 1, 1)
    rows = [{"incident_id": f"I{i}", "application_id": ["A1", "A2", None][i % 3],
             "severity": ["High", "high", "Major", None][i % 4], "sla_breached": [1, 0, None][i % 3],
             "opened_at": t0 + dt.timedelta(hours=i)} for i in range(20)]
    rows.append({**rows[3], "opened_at": t0 + dt.timedelta(days=5)})  # the same incident, landing later
    incidents = frame(spark, "incidents", rows)
    landing, ck, sink = (os.path.join(scratch, p) for p in ("landing", "ck", "sink"))
    _land(incidents.withColumn("loaded_at", F.col("opened_at")).drop("loaded_at"), landing, 4)
    S.unit_incident_stream(spark, landing, apps, ck, sink, max_files=1)
    assert _sorted(S.current_unit_incidents(spark, sink)) == _sorted(incident_rollup(incidents, apps))
    S.compact_unit_incidents(spark, sink)
    assert _sorted(S.current_unit_incidents(spark, sink)) == _sorted(incident_rollup(incidents, apps))


def test_incremental_intake_is_idempotent(spark, scratch):
    tests = _tests(spark)
    target = os.path.join(scratch, "target")
    cutoffs = [dt.datetime(2025, m, 1) for m in range(2, 6)] + [dt.datetime(2026, 1, 1)]
    for c in cutoffs:
        I.load_increment(spark, tests, target, c)
    I.load_increment(spark, tests, target, cutoffs[2])  # an old cutoff loads nothing
    loaded = I.read_loaded(spark, target, tests.schema)
    assert _sorted(loaded) == _sorted(tests)


def test_summary_stream_replays_an_uncommitted_batch_once(spark, scratch):
    tests = _tests(spark)
    landing, ck, sink = (os.path.join(scratch, p) for p in ("landing", "ck", "sink"))
    _land(tests, landing, 4)
    S.test_summary_stream(spark, landing, ck, sink, max_files=2)
    # Stand-in for a crash after the last batch reached the sink but before Spark recorded it
    # as done: drop that batch's commit marker from this test's own checkpoint folder.
    commits = os.path.join(ck, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    S.test_summary_stream(spark, landing, ck, sink, max_files=2)
    assert _sorted(S.current_test_summary(spark, sink)) == _sorted(C.test_summary(tests))
    batches = {r.batch_id for r in spark.read.parquet(sink).select("batch_id").distinct().collect()}
    assert max(batches) == last  # the batch was redone under its own id, not appended as a new one


def test_compacted_summary_reads_the_same(spark, scratch):
    tests = _tests(spark)
    landing, ck, sink = (os.path.join(scratch, p) for p in ("landing", "ck", "sink"))
    _land(tests.filter(F.col("test_id") < 25), landing, 3)
    S.test_summary_stream(spark, landing, ck, sink, max_files=1)
    first = S.compact_test_summary(spark, sink)
    assert first is not None and S.compact_test_summary(spark, sink) is None  # nothing new to fold in
    _land(tests.filter(F.col("test_id") >= 25), landing, 4)
    S.test_summary_stream(spark, landing, ck, sink, max_files=1)
    assert _sorted(S.current_test_summary(spark, sink)) == _sorted(C.test_summary(tests))
    assert S.compact_test_summary(spark, sink) > first
    assert _sorted(S.current_test_summary(spark, sink)) == _sorted(C.test_summary(tests))


def test_incidents_after_known_failed_tests(spark, scratch):
    """Tests loaded too late, of another result or outside the window don't count; copies and a restart add nothing."""
    def test(number, tested, loaded, control="C", result="Fail"):
        return {"test_id": number, "control_id": control, "test_result": result, "test_date": dt.date.fromisoformat(tested), "loaded_at": dt.datetime.fromisoformat(loaded)}

    def incident(name, opened, application="A"):
        return {"incident_id": name, "application_id": application, "severity": "High", "opened_at": dt.datetime.fromisoformat(opened)}

    tests = [test(1, "2026-01-01", "2026-01-02"), test(2, "2026-01-03", "2026-01-04"), test(3, "2026-01-03", "2026-01-04", result="fail"), test(4, "2026-01-03", "2026-01-04", "lost"),
             test(6, "2026-01-03", "2026-01-04T10:00"), test(5, "2026-01-04", "2026-04-10")]
    incidents = [incident("first", "2026-01-02T00:00:01"), incident("second", "2026-01-04T10:00"), incident("third", "2026-04-03"), incident("fourth", "2026-04-04"),
                 incident("elsewhere", "2026-01-05", "B"), incident("nowhere", "2026-01-05", None)]
    controls, risks = frame(spark, "controls", [{"control_id": "C", "risk_id": "R"}] * 2), frame(spark, "risks", [{"risk_id": "R", "application_id": "A"}] * 2)
    for half in (0, 1):
        for name, rows in (("control_tests", tests), ("incidents", incidents)):
            part = rows[half * 3:half * 3 + 3]
            frame(spark, name, part + part[:1]).coalesce(1).write.mode("append").parquet(os.path.join(scratch, name))
        joins.failed_test_incident_stream(spark, os.path.join(scratch, "control_tests"), os.path.join(scratch, "incidents"), controls, risks,
                                          os.path.join(scratch, "checkpoint"), os.path.join(scratch, "sink"), disorder_days=100)
    got = {r.incident_id: (r.failed_tests, r.last_test_id) for r in joins.current_flagged_incidents(spark, os.path.join(scratch, "sink")).collect()}
    assert got == {"first": (1, 1), "second": (2, 2), "third": (2, 6)}
