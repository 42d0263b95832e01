"""Column expressions shared by the reports.

All are built from Spark's built-in functions, so they compile into
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_name(name: str) -> str:
    """A column name as a SQL identifier, for expressions given as SQL text."""
    return "`" + name.replace("`", "``") + "`"


def date_lit(value: dt.date | str) -> Column:
    """A DATE literal, so Catalyst folds comparisons against it."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only space characters.  A tab is not blank."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def score_band(c: str | Column, bands: Iterable[tuple[int, str]], default: str) -> Column:
    """Label of the first ``(cut-off, label)`` whose cut-off the score meets.

    A NULL score meets no cut-off and gets ``default``.
    """
    c = col(c)
    expr = None
    for cut, label in bands:
        expr = F.when(c >= cut, label) if expr is None else expr.when(c >= cut, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def first_match(rules: Iterable[tuple[Column, object]], default: object) -> Column:
    """Value of the first rule whose condition holds, else ``default``."""
    expr = None
    for cond, value in rules:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` as BIGINT (negative when end is earlier)."""
    return F.datediff(col(end), col(start)).cast("bigint")


def is_open(status: str | Column, closed: str = "Closed") -> Column:
    """Status differs from ``closed`` by exact comparison; a NULL status is not open."""
    return col(status) != closed


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity (``b`` > 0).

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the quotient is exact
    for magnitudes below 2**53.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def hundredths_to_decimal(hundredths: Column) -> Column:
    """Turn an integer count of hundredths into DECIMAL(5,2); NULL when it does not fit.

    Averages of corrupt out-of-range scores can exceed 999.99; such a figure
    becomes NULL instead of failing the whole report.
    """
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(5,2)")


def rounded_ratio_2dp(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half up to two decimals, exactly.

    Uses integer arithmetic, ``floor((200*scale*num + den) / (2*den))``
    hundredths, so no binary floating point rounding creeps in.  NULL when the
    denominator is 0 or NULL.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    hundredths = floor_div(F.lit(200 * scale) * num + den, F.lit(2) * den)
    return F.when(den > 0, hundredths_to_decimal(hundredths))


def weighted_sum(weights: Mapping[str, int]) -> Column:
    """Sum of ``coalesce(column, 0) * weight`` over the mapping, as BIGINT."""
    terms = [f"CAST(coalesce({sql_name(name)}, 0) AS BIGINT) * CAST({int(weight)} AS BIGINT)"
             for name, weight in weights.items()]
    return F.expr("CAST(" + (" + ".join(terms) or "0") + " AS BIGINT)")


def fold_text(c: str | Column) -> Column:
    """Lower-case with leading and trailing spaces removed (tabs and inner spaces kept)."""
    return F.lower(F.trim(col(c)))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as BIGINT (0 on no rows)."""
    return F.count_if(cond).cast("long")


def row_fingerprint(columns: list[str]) -> Column:
    """A 96-bit fingerprint of the whole row, used in place of the row in shuffles.

    Two independent hashes (xxHash64 and Murmur3) cover the values, and a
    flag for each column tells whether it is NULL, because both hashes skip
    NULLs.  Equal rows always agree; rows that differ collide with
    negligible probability, and the fingerprint is only ever compared among
    rows that already share a key.  Long text columns stay out of the shuffle.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*values).alias("h64"), F.hash(*values).alias("h32"))
