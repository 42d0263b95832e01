"""Ordered dashboard tables: headline top lists and the worklist orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ranking import global_row_number, top_k


def top_risks(base: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` risks with the highest residual score (NULL last, then risk id)."""
    order = [F.col("residual_score").desc_nulls_last(), F.col("risk_id").asc()]
    return top_k(base, k, order)


def top_failing_controls(effectiveness: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` controls with the most failed, then partial, test results."""
    order = [F.col("failed_tests").desc(), F.col("partial_tests").desc(), F.col("control_id").asc_nulls_last()]
    return top_k(effectiveness, k, order)


def top_attention_items(items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` attention items with the highest priority score."""
    order = [F.col("priority_score").desc(), F.col("item_type").asc(), F.col("item_id").asc()]
    return top_k(items, k, order)


def overdue_actions_by_ageing(overdue: DataFrame) -> DataFrame:
    """Every overdue action numbered in worklist order: oldest band first, then most days overdue."""
    order = [F.col("ageing_band_sort").asc(), F.col("days_overdue").desc(), F.col("action_id").asc()]
    return global_row_number(overdue, order, "row_no")


def dashboard_sort_orders(high_risks: DataFrame, themes: DataFrame, ranked_units: DataFrame,
                          quality: DataFrame) -> DataFrame:
    """Four reports in their dashboard order, each numbered by its score descending.

    One row per report row: report_name, position (1..n within the report),
    item (the row's key), score and label (its rating, priority or severity).
    Each report is numbered with a distributed row number, so a long list of
    high residual risks is never gathered into one task.
    """
    parts = [
        ("high_residual_risks", high_risks, "risk_id", "residual_score", "residual_rating"),
        ("risk_themes", themes, "risk_category", "theme_risk_score", "theme_priority"),
        ("executive_summary_ranked", ranked_units, "business_unit", "risk_exposure_score", "executive_rag"),
        ("data_quality_checks", quality, "issue_type", "issue_count", "severity"),
    ]
    out = None
    for name, df, key, score, label in parts:
        shaped = df.select(F.lit(name).alias("report_name"), F.col(key).alias("item"),
                           F.col(score).cast("long").alias("score"), F.col(label).alias("label"))
        order = [F.col("score").desc_nulls_last(), F.col("item").asc_nulls_first()]
        numbered = global_row_number(shaped, order, "position")
        out = numbered if out is None else out.unionByName(numbered)
    return out.select("report_name", "position", "item", "score", "label")
