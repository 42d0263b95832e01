"""Learning from test history: failure likelihood and exposure-threshold calibration."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where, date_lit
from riskloom.operators.spread import spread
from riskloom.plans.scorecards import executive_summary_over_dates
from riskloom.sources.registers import Registers

CATEGORICAL = ["control_type", "frequency", "key_control", "control_status", "risk_category"]
NUMERIC = ["prior_tests_log", "prior_fail_rate", "prior_partial_rate", "residual_score_filled"]


def monthly_history(control_tests: DataFrame) -> DataFrame:
    """Per control and test month: results before that month, as running totals.

    Tests are first reduced to one row per (control, month) with partial
    aggregation, so a control holding a large share of the feed becomes a
    few dozen rows; the running totals then use a window over months only.
    """
    r = F.col("test_result")
    monthly = control_tests.groupBy("control_id", F.trunc("test_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), count_where(r == P.RESULT_FAIL).alias("f"),
        count_where(r == P.RESULT_PARTIAL).alias("p"))
    before = Window.partitionBy("control_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        "control_id", "month",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("prior_tests"),
        F.coalesce(F.sum("f").over(before), F.lit(0)).alias("prior_fails"),
        F.coalesce(F.sum("p").over(before), F.lit(0)).alias("prior_partials"))


def _features(df: DataFrame) -> DataFrame:
    n = F.col("prior_tests")
    return df.select(
        "*",
        F.log1p(n.cast("double")).alias("prior_tests_log"),
        F.when(n > 0, F.col("prior_fails") / n).otherwise(0.0).alias("prior_fail_rate"),
        F.when(n > 0, F.col("prior_partials") / n).otherwise(0.0).alias("prior_partial_rate"),
        F.coalesce(F.col("residual_score"), F.lit(0)).cast("double").alias("residual_score_filled"),
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(f"{c}_t") for c in CATEGORICAL],
    )


def _control_attributes(r: Registers) -> DataFrame:
    """One row per control id with its attributes and its risk's theme and residual score."""
    risk = r.risks.select("risk_id", "risk_category", "residual_score").dropDuplicates(["risk_id"])
    ctl = r.controls.dropDuplicates(["control_id"]).select(
        "control_id", "risk_id", "control_name", "control_type", "frequency", "key_control", "control_status")
    return ctl.join(risk, "risk_id", "left")


def control_failure_model(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF, holdout_days: int = 120) -> DataFrame:
    """Train a failure classifier on test history and score every control's next test.

    Past tests are labelled by whether they failed, with features from the
    control, its risk and the control's results in the months before the
    test.  Tests of one control and month that ended alike have the same
    features, so they are counted and train the model as one weighted row.  These rows are kept
    while it learns, so the feed is not read again for each of its passes.  Tests in the last ``holdout_days`` before
    ``as_of`` are held out to measure ranking quality (area under ROC),
    reported on every output row.  Scores use the full history to ``as_of``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    tests = r.control_tests.filter(F.col("test_date") < date_lit(as_of))
    history = monthly_history(tests)
    attrs = _control_attributes(r)
    failed = F.coalesce(F.col("test_result") == P.RESULT_FAIL, F.lit(False)).cast("double")
    split = date_lit(as_of - dt.timedelta(days=holdout_days))
    counted = tests.groupBy("control_id", F.trunc("test_date", "month").alias("month"), failed.alias("label"),
                            (F.col("test_date") >= split).alias("held_out")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    rows = counted.join(history, ["control_id", "month"], "left").join(attrs, "control_id", "left")
    rows = _features(rows.fillna(0, ["prior_tests", "prior_fails", "prior_partials"]))
    examples = spread(rows, tests.count(), "control_id", "month").select(
        *NUMERIC, *[f"{c}_t" for c in CATEGORICAL], "label", "held_out", "weight").persist()
    train, holdout = examples.filter(~F.col("held_out")), examples.filter("held_out")

    indexer = StringIndexer(inputCols=[f"{c}_t" for c in CATEGORICAL], outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_v" for c in CATEGORICAL]], outputCol="features")
    lr = LogisticRegression(maxIter=30, regParam=0.01, weightCol="weight")
    try:
        model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC", weightCol="weight").evaluate(model.transform(holdout))
    finally:
        examples.unpersist()

    totals = tests.groupBy("control_id").agg(
        F.count(F.lit(1)).alias("prior_tests"),
        count_where(F.col("test_result") == P.RESULT_FAIL).alias("prior_fails"),
        count_where(F.col("test_result") == P.RESULT_PARTIAL).alias("prior_partials"))
    current = _features(attrs.join(totals, "control_id", "left")
                        .fillna(0, ["prior_tests", "prior_fails", "prior_partials"]))
    scored = model.transform(current)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "control_id", "control_name", "risk_category",
        F.col("prior_tests").cast("long").alias("tests_seen"),
        F.col("prior_fails").cast("long").alias("failures_seen"),
        F.round(vector_to_array("probability")[1], 4).alias("failure_probability"),
        F.lit(round(float(auc), 4)).alias("holdout_auc"))


LATE_MODEL_NUMBERS = ["days_to_due", "days_open", "days_unchanged", "changes"]
LATE_MODEL_LABELS = ["status", "severity"]


def actions_due(changes: DataFrame, actions: DataFrame, dates: list[dt.date], horizon_days: int) -> DataFrame:
    """Actions open at each of ``dates`` and due within the horizon, as the log knew them on that day.

    A change counts from the first of the dates on which it was known.  One row for each action and date,
    with the features of the model and ``closed_at``, the first closure after that date, if there is one.
    The log is dealt out by action once, before its rows are repeated for each date.
    """
    severities = actions.groupBy("action_id").agg(F.first("severity").alias("severity"))
    log = spread(changes.select("action_id", "change_id", "changed_at", "status", "due_date"), changes.count(), "action_id").distinct()
    known = F.filter(F.array(*map(date_lit, dates)), lambda d: d >= F.col("changed_at").cast("date"))
    place = F.struct("changed_at", "change_id")
    standing = (log.select("*", F.explode(known).alias("at")).groupBy("action_id", "at").agg(
        F.max_by(F.struct("status", "due_date"), place).alias("s"), F.min("changed_at").cast("date").alias("raised"),
        F.max("changed_at").cast("date").alias("changed"), F.count(F.lit(1)).cast("double").alias("changes")))
    left = F.datediff("s.due_date", "at")
    standing = standing.filter((F.col("s.status") != P.CLOSED) & left.between(1, horizon_days))
    closures = log.filter(F.col("status") == P.CLOSED).select("action_id", F.col("changed_at").cast("date").alias("closed"))
    later = standing.select("action_id", "at").join(closures, "action_id").filter("closed > at").groupBy("action_id", "at").agg(
        F.min("closed").alias("closed_at"))
    return standing.join(later, ["action_id", "at"], "left").join(severities, "action_id", "left").select(
        "action_id", "at", F.col("s.due_date").alias("due_date"), "closed_at", F.col("s.status").alias("status"),
        F.coalesce("severity", F.lit("unknown")).alias("severity"), left.cast("double").alias("days_to_due"),
        F.datediff("at", "raised").cast("double").alias("days_open"), F.datediff("at", "changed").cast("double").alias("days_unchanged"), "changes")


def late_action_model(changes: DataFrame, actions: DataFrame, as_of: dt.date, horizon_days: int = 90, lessons: int = 6) -> DataFrame:
    """The chance that each open action due within the horizon is not closed by its due date.

    Learns from how actions stood at ``lessons`` earlier dates, 30 days apart, the last of them a horizon
    before ``as_of``, so that it is known how each ended.  Later changes are never read.  The examples are kept
    while the model learns, so the log is not read again for each of its passes.  Without earlier
    examples of both outcomes every chance is the share that was late, or 0.5.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    known = changes.filter(F.col("changed_at") < date_lit(as_of + dt.timedelta(days=1)).cast("timestamp_ntz"))
    dates = [as_of - dt.timedelta(days=horizon_days + 30 * i) for i in range(lessons)]
    late = F.coalesce(F.col("closed_at") > F.col("due_date"), F.lit(True)).cast("double")
    examples = actions_due(known, actions, dates, horizon_days).withColumn("label", late)
    examples = examples.groupBy(*LATE_MODEL_NUMBERS, *LATE_MODEL_LABELS, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    examples = examples.repartition(changes.sparkSession.sparkContext.defaultParallelism).persist()
    current = actions_due(known, actions, [as_of], horizon_days)
    indexed, encoded = [f"{c}_i" for c in LATE_MODEL_LABELS], [f"{c}_v" for c in LATE_MODEL_LABELS]
    try:
        shares = examples.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
        if shares in (None, 0.0, 1.0):
            return current.select("action_id", "due_date", F.lit(0.5 if shares is None else shares).alias("late_probability"))
        model = Pipeline(stages=[
            StringIndexer(inputCols=LATE_MODEL_LABELS, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*LATE_MODEL_NUMBERS, *encoded], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001, weightCol="weight"),
        ]).fit(examples)
    finally:
        examples.unpersist()
    return model.transform(current).select("action_id", "due_date", vector_to_array("probability")[1].alias("late_probability"))


# Candidate weights searched by the calibration: each combination of these values.
WEIGHT_GRID = {
    "w_high_risk": (3, 5, 8),
    "w_failed_test": (0, 1, 2),
    "w_overdue_action": (2, 4, 6),
    "w_high_incident": (1, 3, 5),
}


def exposure_threshold_calibration(r: Registers, as_of: dt.date = P.DEFAULT_AS_OF,
                                   prev_as_of: dt.date | None = None) -> DataFrame:
    """Search weights and thresholds whose fixed ratings stay meaningful as units grow.

    Scores are taken per 100 open risks of the unit, so a unit does not turn
    red only by being large.  For each candidate weighting, the red and amber
    thresholds are the upper and lower thirds of the units' scores at
    ``prev_as_of`` (by default 92 days before ``as_of``); the same thresholds then rate the units at ``as_of``.
    Candidates are ranked by how many units keep their rating (stable
    thresholds stay meaningful over time), then by how evenly the ratings
    spread.  The candidate grid is fixed and small, so it travels with each
    unit row as an array rather than through a join.
    """
    prev_as_of = prev_as_of or as_of - dt.timedelta(days=92)
    figures = executive_summary_over_dates(r, [prev_as_of, as_of])
    names = list(WEIGHT_GRID)
    combos = list(itertools.product(*WEIGHT_GRID.values()))
    grid = F.array(*[F.struct(F.lit(i).alias("candidate"), *[F.lit(v).alias(n) for n, v in zip(names, combo)])
                     for i, combo in enumerate(combos)])
    size = F.greatest(F.col("total_risks"), F.lit(1)).cast("double")
    scored = figures.select("as_of", "business_unit", "high_residual_risks", "failed_control_tests",
                            "overdue_actions", "high_severity_incidents", "total_risks",
                            F.explode(grid).alias("c")).select(
        "as_of", "business_unit", "c.*",
        (100.0 * (F.col("c.w_high_risk") * F.col("high_residual_risks")
                  + F.col("c.w_failed_test") * F.col("failed_control_tests")
                  + F.col("c.w_overdue_action") * F.col("overdue_actions")
                  + F.col("c.w_high_incident") * F.col("high_severity_incidents")) / size).alias("score"))
    prev = scored.filter(F.col("as_of") == date_lit(prev_as_of))
    thresholds = prev.groupBy("candidate").agg(
        F.percentile_approx("score", [1.0 / 3, 2.0 / 3], 10000).alias("_q"))
    thresholds = thresholds.select("candidate", F.col("_q")[1].alias("red"), F.col("_q")[0].alias("amber"))

    def rag(score):
        return F.when(score >= F.col("red"), "Red").when(score >= F.col("amber"), "Amber").otherwise("Green")

    rated = scored.join(F.broadcast(thresholds), "candidate").withColumn("rag", rag(F.col("score")))
    by_unit = rated.groupBy("candidate", *names, "red", "amber", "business_unit").agg(
        F.max(F.when(F.col("as_of") == date_lit(prev_as_of), F.col("rag"))).alias("prev_rag"),
        F.max(F.when(F.col("as_of") == date_lit(as_of), F.col("rag"))).alias("curr_rag"))
    summary = by_unit.groupBy("candidate", *names, "red", "amber").agg(
        F.count(F.lit(1)).alias("units"),
        count_where(F.col("curr_rag") == "Red").alias("red_units"),
        count_where(F.col("curr_rag") == "Amber").alias("amber_units"),
        count_where(F.col("curr_rag") == "Green").alias("green_units"),
        count_where(F.col("curr_rag") == F.col("prev_rag")).alias("stable_units"))
    spread = (F.least("red_units", "amber_units", "green_units") / F.greatest(F.col("units"), F.lit(1)))
    out = summary.select(
        *names, F.round("red", 2).alias("red_per_100_risks"), F.round("amber", 2).alias("amber_per_100_risks"),
        "units", "red_units", "amber_units", "green_units", "stable_units",
        F.round(F.col("stable_units") / F.greatest(F.col("units"), F.lit(1)), 4).alias("stable_share"),
        F.round(spread, 4).alias("balance"))
    order = Window.orderBy(F.col("stable_share").desc(), F.col("balance").desc(), *[F.col(n) for n in names])
    return out.withColumn("rank_no", F.row_number().over(order).cast("long"))
