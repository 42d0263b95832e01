"""Counting rule violations in one pass per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import count_where, sql_name


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]], name_col: str = "rule",
                count_col: str = "violations") -> DataFrame:
    """One row per named rule with the number of rows meeting it.

    All rules of a table are counted by a single global aggregate, so the
    table is scanned once and each task sends one partial row.  A global
    aggregate always yields a row, so an empty or clean table still reports
    every rule with 0.
    """
    agg = df.agg(*[count_where(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    pairs = F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(f"_r{i}").alias(count_col))
        for i, (name, _) in enumerate(rules)
    ])
    return agg.select(F.inline(pairs))


def _text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def value_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL, empty and all-space counts for each text column of one table.

    One global aggregate over the table computes every column's counts, then
    the single result row is unfolded to one row per column with ``stack``.
    The expressions are passed as SQL text in one call each, since building
    over a hundred aggregates column object by column object costs thousands
    of round trips to the JVM.
    """
    aggs = ["count(1) AS _total"]
    for i, c in enumerate(columns):
        q = sql_name(c)
        aggs += [f"count_if({q} IS NULL) AS _n{i}", f"count_if({q} = '') AS _e{i}",
                 f"count_if({q} <> '' AND trim({q}) = '') AS _s{i}"]
    agg = df.selectExpr(*aggs)
    rows = ", ".join(f"{_text(table)}, {_text(c)}, _total, _n{i}, _e{i}, _s{i}" for i, c in enumerate(columns))
    out = agg.selectExpr(f"stack({len(columns)}, {rows}) AS "
                         "(table_name, column_name, total_rows, null_count, empty_count, space_count)")
    return out.withColumn("blank_count", F.col("null_count") + F.col("empty_count") + F.col("space_count"))
