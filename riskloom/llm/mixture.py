"""Sample documents so that sources, languages and topics have chosen shares of the tokens.

The tokens of each combination of values are summed first.  Iterative proportional fitting then scales
the combinations to each column's target shares in turn until all hold together, never keeping more of
a combination than there is.  The scaled share of a combination is the probability with which each of
its documents is sampled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "(other)"
Targets = dict[str, dict[str, float]]


def words(text: Column) -> Column:
    """Words of a text, as an estimate of its tokens."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_form(text: Column) -> Column:
    """The form of a text, for corpora without topics: table, capitals, short, long or prose."""
    text, n = F.coalesce(text, F.lit("")), words(text)
    return (
        F.when(F.regexp_count(text, F.lit(r"\|")) * 10 > n, "table")
        .when(F.regexp_count(text, F.lit(r"[A-Z]{3,}")) * 2 > n, "capitals")
        .when(n < 100, "short").when(n >= 1000, "long").otherwise("prose")
    )


def tempered_targets(docs: DataFrame, columns: list[str], tokens: Column, power: float = 0.7, least: float = 0.001) -> Targets:
    """Targets between the shares that values have (power 1) and equal shares (power 0).

    Values with less than ``least`` of the tokens share one target, so a column has at most 1 / least.
    """
    targets = {}
    total = docs.agg(F.sum(tokens)).first()[0] or 0
    for column in columns:
        sums = docs.groupBy(F.col(column).cast("string").alias("value")).agg(F.sum(tokens).alias("n"))
        large = sums.where(F.col("value").isNotNull() & (F.col("n") >= least * total) & (F.col("n") > 0)).collect()
        shares = {r["value"]: r["n"] / total for r in large}
        shares[OTHER] = max(0.0, 1 - sum(shares.values()))
        powered = {value: share**power for value, share in shares.items() if share > 1e-12}
        targets[column] = {value: p / sum(powered.values()) for value, p in powered.items()}
    return targets


def rake(tokens: np.ndarray, groups: list[np.ndarray], shares: list[np.ndarray], keep: float, rounds: int = 500) -> np.ndarray:
    """The part of each combination to keep so that ``keep`` of all tokens remain in the given shares.

    ``groups`` has each combination's value in each column, ``shares`` each value's target.  Parts never
    exceed 1; where targets ask for more than there is, the result is as near as that allows.
    """
    part = np.full(len(tokens), keep)
    for _ in range(rounds):
        before = part.copy()
        for group, share in zip(groups, shares):
            present = np.bincount(group, tokens, len(share)) > 0
            wanted = np.where(present, share, 0) / max(share[present].sum(), 1e-12) * keep * tokens.sum()
            have = np.bincount(group, tokens * part, len(share))
            part = np.minimum(1.0, part * (wanted / np.maximum(have, 1e-12))[group])
        if np.abs(part - before).max() < 1e-9:
            break
    return part


def sample(docs: DataFrame, targets: Targets, tokens: Column, keep: float = 0.8, seed: int = 1, id_col: str = "doc_id") -> DataFrame:
    """Decide for each document whether the mixture takes it.

    ``targets`` gives for each column the share of each value; values it doesn't list, and null, count as
    ``OTHER``.  ``keep`` is the part of all tokens to sample.  Adds ``n_tokens``, ``probability`` and
    ``sampled`` to ``docs``.  The choice depends only on the id and ``seed``, so it is the same each time.
    A document without tokens is sampled like the others of its kind.  Documents without an id are taken or
    left together within a kind.
    """
    cells = {f"_mix_{i}": (column, list(shares)) for i, (column, shares) in enumerate(targets.items())}
    counted = docs.withColumn("n_tokens", tokens).withColumns({
        name: F.when(F.col(column).cast("string").isin(values), F.col(column).cast("string")).otherwise(OTHER)
        for name, (column, values) in cells.items()})
    names = list(cells)
    sums = counted.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("n")).toPandas()
    groups, shares = [], []
    for name, (column, values) in cells.items():
        values = list(dict.fromkeys([*values, OTHER]))
        groups.append(sums[name].map(values.index).to_numpy(np.int64))
        shares.append(np.array([targets[column].get(value, 0.0) for value in values]))
    parts = rake(sums["n"].fillna(0).to_numpy(float), groups, shares, keep) if len(sums) else np.zeros(0)
    rows = [(*map(str, row), float(part)) for row, part in zip(sums[names].itertuples(index=False), parts)]
    # One row for each combination of listed values: its size is set by the targets.
    kept = docs.sparkSession.createDataFrame(rows, ", ".join(f"{name} string" for name in names) + ", _mix_part double")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / float(2**53)
    return counted.join(F.broadcast(kept), names).withColumn("probability", F.col("_mix_part")).withColumn(
        "sampled", chance < F.col("probability")).drop("_mix_part", *names)
