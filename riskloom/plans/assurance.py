"""Whether control tests can be relied on: failure streaks, incidents that follow, and who tested."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import policy as P
from riskloom.functions.columns import count_where, date_lit, first_match, rounded_ratio_2dp
from riskloom.operators.spread import spread

RATED = (P.RESULT_PASS, P.RESULT_FAIL, P.RESULT_PARTIAL)


def control_failure_streaks(control_tests: DataFrame) -> DataFrame:
    """Current and longest run of tests without a pass for each control.

    A control may hold a large part of the feed, so its tests are first reduced to one row a day, day by
    day in separate tasks: passes, and the tests not passed before the first and after the last of them.
    Streaks across days are then joined from these few rows.  The number of tasks follows the size of the
    feed, so none of them needs more memory when it grows.
    """
    feed = control_tests.count()
    rated = (control_tests.filter(F.col("control_id").isNotNull() & F.col("test_result").isin(*RATED))
             .select("control_id", "test_date", "test_id", (F.col("test_result") == P.RESULT_PASS).alias("passed")))
    tests = spread(rated, feed, "control_id", "test_date").distinct()
    day = ["control_id", "test_date"]
    passes = F.count_if("passed").over(Window.partitionBy(*day).orderBy("test_id"))
    runs = tests.withColumn("run", passes).groupBy(*day, "run").agg(
        F.count(F.lit(1)).alias("tests"), count_where(~F.col("passed")).alias("length"))
    days = runs.groupBy(*day).agg(
        F.sum("tests").alias("tests"), F.max("run").alias("passes"), F.max("length").alias("longest"),
        F.sum(F.when(F.col("run") == 0, F.col("length")).otherwise(0)).alias("head"), F.max_by("length", "run").alias("tail"))

    before = F.sum("passes").over(Window.partitionBy("control_id").orderBy("test_date")) - F.col("passes")
    ends = F.array(F.struct(F.col("before").alias("run"), F.col("head").alias("length"), "tests", "longest"),
                   F.struct((F.col("before") + F.col("passes")).alias("run"), F.when(F.col("passes") > 0, F.col("tail")).otherwise(0).alias("length"),
                            F.lit(0).cast("long").alias("tests"), F.lit(0).cast("long").alias("longest")))
    joined = (spread(days, feed, "control_id").withColumn("before", before).select("control_id", "test_date", F.explode(ends).alias("e"))
              .groupBy("control_id", "e.run").agg(
                  F.sum("e.length").alias("length"), F.min(F.when(F.col("e.length") > 0, F.col("test_date"))).alias("since"),
                  F.sum("e.tests").alias("tests"), F.max("e.longest").alias("longest")))
    return joined.groupBy("control_id").agg(
        F.sum("tests").alias("tests"), F.max_by("length", "run").alias("current_streak"), F.max_by("since", "run").alias("current_since"),
        F.greatest(F.max("length"), F.max("longest")).alias("longest_streak"))


def incidents_after_failed_tests(control_tests: DataFrame, controls: DataFrame, risks: DataFrame, incidents: DataFrame,
                                 as_of: dt.date = P.DEFAULT_AS_OF, window_days: int = 90) -> DataFrame:
    """Per risk theme and test result, how many tests were followed by an incident on the same application.

    Tests are counted per control and day before any join.  The counts and the days with incidents of an
    application then lie on one time line, where a window looks ahead, so no test meets each incident.
    """
    counted = (control_tests.filter(F.col("test_result").isin(*RATED) & (F.col("test_date") < date_lit(as_of - dt.timedelta(days=window_days))))
               .select("test_id", "control_id", "test_date", "test_result").distinct()
               .groupBy("control_id", "test_date", "test_result").agg(F.count(F.lit(1)).alias("n")))
    risk = risks.select("risk_id", "risk_category", "application_id").filter(F.col("application_id").isNotNull()).distinct()
    placed = (counted.join(controls.select("control_id", "risk_id").distinct(), "control_id").join(risk, "risk_id")
              .groupBy("application_id", F.unix_date("test_date").alias("day"), "risk_category", "test_result").agg(F.sum("n").alias("n")))
    days = incidents.filter(F.col("application_id").isNotNull()).select(
        "application_id", F.unix_date(F.col("opened_at").cast("date")).alias("day")).distinct()
    line = placed.unionByName(days, allowMissingColumns=True)
    ahead = Window.partitionBy("application_id").orderBy("day").rangeBetween(1, window_days)
    followed = line.withColumn("followed", F.coalesce(F.max(F.col("n").isNull()).over(ahead), F.lit(False))).filter(F.col("n").isNotNull())
    return followed.groupBy("risk_category", "test_result").agg(
        F.sum("n").alias("tests"), F.sum(F.when(F.col("followed"), F.col("n")).otherwise(0)).alias("followed_tests"),
    ).withColumn("followed_pct", rounded_ratio_2dp(F.col("followed_tests"), F.col("tests"), scale=100))


def test_independence_conflicts(control_tests: DataFrame, controls: DataFrame, risks: DataFrame) -> DataFrame:
    """Tests performed by the owner of the control or of its risk.

    Names are compared without spaces and tabs at their ends.  Both joins read plain tables, so that
    Spark can split a control with very many tests; copies go afterwards, when few rows are left.
    """
    def name(column: str) -> Column:
        return F.btrim(column, F.lit(" \t"))

    tests = control_tests.select("test_id", "control_id", "test_date", "test_result", name("tester").alias("tester")).filter("tester <> ''")
    owners = controls.select("control_id", "risk_id", name("control_owner").alias("control_owner"))
    joined = tests.join(owners, "control_id").join(risks.select("risk_id", name("risk_owner").alias("risk_owner")), "risk_id", "left")
    owns_control = F.coalesce(F.col("tester") == F.col("control_owner"), F.lit(False))
    owns_risk = F.coalesce(F.col("tester") == F.col("risk_owner"), F.lit(False))
    conflict = first_match([(owns_control & owns_risk, "both"), (owns_control, "control owner"), (owns_risk, "risk owner")], None)
    return joined.select("test_id", "control_id", "test_date", "test_result", "tester", conflict.alias("conflict")).filter(
        F.col("conflict").isNotNull()).distinct()


def failure_rate_shifts(control_tests: DataFrame, controls: DataFrame, risks: DataFrame, least_g: float = 20.0) -> DataFrame:
    """The day from which on a risk theme's tests failed at the most different rate, and whether that is more than chance.

    Each day splits a theme's tests in two.  The likelihood-ratio statistic ``g`` tells how badly one failure rate
    fits both sides; the day with the greatest one is reported, as a shift if it is ``least_g`` or more.  As the best
    of many days is taken, this asks for more than the usual 3.84.  Tests are counted per control and day before any join.
    """
    tests = control_tests.filter(F.col("test_result").isin(*RATED)).select("test_id", "control_id", "test_date", "test_result").distinct()
    counted = tests.groupBy("control_id", "test_date").agg(
        F.count(F.lit(1)).alias("tests"), count_where(F.col("test_result") == P.RESULT_FAIL).alias("failed"))
    themes = controls.select("control_id", "risk_id").distinct().join(risks.select("risk_id", "risk_category").distinct(), "risk_id")
    days = counted.join(themes, "control_id", "left").groupBy("risk_category", "test_date").agg(
        F.sum("tests").alias("tests"), F.sum("failed").alias("failed"))

    theme = Window.partitionBy("risk_category")
    earlier = theme.orderBy("test_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("risk_category", "test_date", F.sum("tests").over(earlier).alias("before"), F.sum("failed").over(earlier).alias("failed_before"),
                       F.sum("tests").over(theme).alias("tests"), F.sum("failed").over(theme).alias("failed"))
    before, failed_before, tests, failed = map(F.col, ("before", "failed_before", "tests", "failed"))
    after, failed_after = tests - before, failed - failed_before

    def term(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * tests / (row * column))).otherwise(0.0)

    g = 2 * (term(failed_before, before, failed) + term(before - failed_before, before, tests - failed)
             + term(failed_after, after, failed) + term(after - failed_after, after, tests - failed))
    splits = days.withColumn("g", F.when((before > 0) & (failed > 0) & (failed < tests), g))
    splits = splits.withColumn("greatest", F.max("g").over(theme))
    split = F.struct("test_date", "g", (failed_before / before).alias("rate_before"), (failed_after / after).alias("rate_after"))
    return splits.groupBy("risk_category").agg(
        F.first("tests").alias("tests"), F.min(F.when(F.col("g") >= F.col("greatest") - 1e-9, split)).alias("s"),
    ).select("risk_category", "tests", F.col("s.test_date").alias("shift_date"), "s.rate_before", "s.rate_after", "s.g",
             F.coalesce(F.col("s.g") >= least_g, F.lit(False)).alias("shifted"))


def retest_sample(control_tests: DataFrame, controls: DataFrame, risks: DataFrame, per_theme: int = 25, seed: int = 1) -> DataFrame:
    """Tests for an independent reviewer to repeat: ``per_theme`` of each risk theme, or all if there are fewer.

    They are drawn one by one without replacement, with chances in proportion to the residual score of the risk.
    Each test gets an exponential waiting time with its score as the rate, and the shortest ones are taken, which
    gives that very order of drawing.  The times follow from ``seed`` and the test's id alone, so a repetition
    draws the same tests.  Each task hands on its own shortest ones only; there are more tasks, not larger ones,
    when the feed grows.
    """
    tests = control_tests.filter(F.col("test_result").isin(*RATED)).select("test_id", "control_id", "test_result")
    weights = controls.select("control_id", "risk_id").join(risks.select("risk_id", "risk_category", "residual_score"), "risk_id").filter("residual_score > 0")
    eligible = spread(tests.join(weights.drop("risk_id").distinct(), "control_id"), control_tests.count(), "test_id").distinct()
    # 53 bits of a hash, as a number between 0 and 1.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.xxhash64("test_id", F.lit(seed))), 11) + 0.5) / 2.0**53
    order = Window.partitionBy("risk_category").orderBy("waiting", "test_id")
    drawn = eligible.withColumn("waiting", -F.log(chance) / F.col("residual_score")).withColumn("draw", F.row_number().over(order)).filter(F.col("draw") <= per_theme)
    return drawn.select("risk_category", "draw", "test_id", "control_id", "test_result", "residual_score")
