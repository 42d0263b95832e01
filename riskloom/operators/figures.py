"""Joining pre-aggregated figures onto a spine of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import sql_name


def attach_figures(spine: DataFrame, key: str, figures: Sequence[DataFrame],
                   keep_null: Sequence[str] = ()) -> DataFrame:
    """Left-join each figures table to ``spine`` on ``key`` and fill gaps with 0.

    Matching is plain equality, so a NULL key on the spine gets zeros.  Each
    figures table must already hold one row per key: aggregating before the
    join is what keeps register rows from fanning out.  Columns named in
    ``keep_null`` are left NULL when missing.
    """
    out = spine
    for fig in figures:
        out = out.join(fig, on=key, how="left")
    fill = {c for fig in figures for c in fig.columns if c != key and c not in keep_null}
    # One projection given as SQL text: a single call however many figures there are.
    return out.selectExpr(*[f"CAST(coalesce({sql_name(c)}, 0) AS BIGINT) AS {sql_name(c)}" if c in fill
                            else sql_name(c) for c in out.columns])

