"""Exact half-up rounding to two decimals, checked against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.functions.columns import rounded_ratio_2dp

PAIRS = st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**6)), min_size=1, max_size=200)


def _expected(num: int, den: int, scale: int):
    """Half-up to hundredths; NULL without a denominator or beyond what DECIMAL(5,2) holds."""
    if den == 0:
        return None
    value = (Decimal(scale * num) / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if value < 1000 else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=PAIRS)
def test_rounded_ratio_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = df.select("num", "den", rounded_ratio_2dp(F.col("num"), F.col("den")).cast("decimal(20,2)").alias("v"))
    for r in got.collect():
        assert r.v == _expected(r.num, r.den, 1), (r.num, r.den, r.v)


def test_pass_rate_boundaries(spark):
    # 17999 of 20000 is 89.995 and rounds up; 1 of 32 is 3.125 and rounds up; 2 of 3 is 66.67.
    cases = [(17999, 20000), (1, 32), (2, 3), (1, 3), (0, 5), (5, 5), (3, 0)]
    df = spark.createDataFrame(cases, "num long, den long")
    got = [r.v for r in df.select(rounded_ratio_2dp(F.col("num"), F.col("den"), scale=100).alias("v")).collect()]
    assert got == [_expected(n, d, 100) for n, d in cases]
