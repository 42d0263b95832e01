"""Domain-free operators checked against brute force on rows built here."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators.checks import rule_counts
from riskloom.operators.figures import attach_figures
from riskloom.operators.ranking import global_row_number, tiers, top_k


def _rows(n, seed=7):
    rnd = random.Random(seed)
    # Made-up rows with many ties and NULLs so that order keys collide.
    return [(rnd.randint(0, 5), rnd.choice([None, 1, 2, 3]), f"k{rnd.randint(0, 40):03d}") for _ in range(n)]


def test_global_row_number_matches_sorted_order(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "a int, b int, k string")
    order = [F.col("a").asc(), F.col("b").desc_nulls_last(), F.col("k").asc()]
    got = global_row_number(df, order, "n", num_partitions=7).collect()
    assert sorted(r.n for r in got) == list(range(1, 501))
    expected = sorted(rows, key=lambda r: (r[0], (r[1] is None, -(r[1] or 0)), r[2]))
    by_number = [(r.a, r.b, r.k) for r in sorted(got, key=lambda r: r.n)]
    assert by_number == expected
    assert [(r.a, r.b, r.k) for r in got] == expected  # partitions come back in order


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert global_row_number(df, [F.col("a")], "n").count() == 0


def test_top_k_is_prefix_of_full_order(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "a int, b int, k string")
    order = [F.col("a").desc(), F.col("k").asc()]
    got = top_k(df, 20, order).collect()
    assert [r.rank_no for r in got] == list(range(1, 21))
    expected = sorted(rows, key=lambda r: (-r[0], r[2]))[:20]
    assert [(r.a, r.k) for r in got] == [(e[0], e[2]) for e in expected]


def test_rule_counts_one_row_per_rule_even_when_empty(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    rules = [("big", F.col("x") > 2), ("missing", F.col("x").isNull()), ("none", F.lit(False))]
    got = {r.rule: r.violations for r in rule_counts(df, rules).collect()}
    assert got == {"big": 1, "missing": 1, "none": 0}
    empty = rule_counts(df.limit(0), rules).collect()
    assert sorted((r.rule, r.violations) for r in empty) == [("big", 0), ("missing", 0), ("none", 0)]


def test_attach_figures_zero_fills_and_null_key_gets_zero(spark):
    spine = spark.createDataFrame([("a",), ("b",), (None,)], "g string")
    figs = spark.createDataFrame([("a", 3), (None, 9)], "g string, n long")
    got = {r.g: r.n for r in attach_figures(spine, "g", [figs]).collect()}
    assert got == {"a": 3, "b": 0, None: 0}


ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.text("ab", max_size=2)), max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 9))
def test_row_numbers_follow_the_order_for_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, k string")
    got = global_row_number(df, [F.col("a").desc_nulls_last(), F.col("k").asc()], "n", num_partitions=parts)
    ordered = [(r.a, r.k) for r in sorted(got.collect(), key=lambda r: r.n)]
    assert sorted(r.n for r in got.collect()) == list(range(1, len(rows) + 1))
    assert ordered == sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(1, 40))
def test_tiers_sizes_for_any_count(spark, n):
    df = spark.range(n).select(F.col("id").cast("int").alias("s"))
    sizes = {r.t: r["count"] for r in tiers(df, [F.col("s")], ["a", "b", "c"], "t").groupBy("t").count().collect()}
    base, extra = divmod(n, 3)
    expected = {lab: base + (1 if i < extra else 0) for i, lab in enumerate("abc")}
    assert sizes == {k: v for k, v in expected.items() if v}
