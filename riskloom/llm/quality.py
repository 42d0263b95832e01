"""Score documents for quality from labelled examples.

Each text is reduced to a few statistics (shares of kinds of characters, word lengths, repetition).
Random Fourier features turn them into coordinates in which a linear model acts like one with a
Gaussian kernel.  Ridge regression is fitted from normal equations that are summed within partitions,
so any number of labelled rows can take part, and isotonic regression turns its values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import text_blocks, word_hashes
from riskloom.session import run_folder

#: Characters whose share of the text is a statistic.
CHARACTER_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"|", b"*#$%&@^~_+=<>{}[]\\", b"-;:'\"()/"]
STATISTICS = len(CHARACTER_KINDS) + 7
BINS = 1000


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = np.zeros((len(CHARACTER_KINDS), 256), np.int32)
    for k, characters in enumerate(CHARACTER_KINDS):
        kinds[k, list(characters)] = 1
    for batch in batches:
        rows = []
        for _, data, offsets in text_blocks(batch.column(1)):
            size = np.maximum(np.diff(offsets), 1)
            shares = [np.diff(np.concatenate(([0], np.cumsum(kind[data])))[offsets]) / size for kind in kinds]
            hashes, lengths, first = word_hashes(data, offsets)
            words = np.diff(first)
            some = np.maximum(words, 1)

            def per_word(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[first]) / some

            again = np.zeros((2, len(hashes)))
            for lag in (1, 2):
                again[lag - 1, lag:] = hashes[lag:] == hashes[:-lag]
            distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])])
            rows.append(np.column_stack([
                *shares, np.log1p(np.diff(offsets)), np.log1p(words), per_word(lengths), np.sqrt(per_word(lengths.astype(float) ** 2)),
                per_word(again[0]), per_word(again[1]), distinct / some,
            ]))
        values = np.concatenate(rows) if rows else np.zeros((0, STATISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(values)], ["id", "statistics"])


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.ravel())


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, statistics) for each text, written to the shared folder; a null text counts as empty."""
    folder = run_folder(docs.sparkSession, "quality")
    kind = docs.schema[id_col].dataType.simpleString()
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _statistics, f"id {kind}, statistics array<double>"
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


@dataclass
class QualityModel:
    """A fitted scorer; its size doesn't depend on the number of documents."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    edges: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos(((statistics - self.mean) / self.scale) @ self.directions + self.phases)
        return np.column_stack([waves * np.sqrt(2 / len(self.phases)), np.ones(len(statistics))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of good quality; 0.5 where nothing was labelled."""
        if self.weights is None:
            return np.full(len(statistics), 0.5)
        return np.interp(self.raw(statistics), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (v, w, n), (u, x, m) = pools.pop(), pools.pop()
            pools.append([(v * w + u * x) / (w + x), w + x, n + m])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from (id, statistics, label) rows, label 1 for good quality.

    A fifth of the rows, chosen by id, is kept out of the regression and calibrates its values.  Other
    labels and null labels are ignored.
    """
    rows = labelled.where("label IN (0, 1)").withColumn("calibrates", F.pmod(F.crc32(F.concat(F.lit("c"), F.col("id").cast("string"))), F.lit(5)) == 0)
    each = [F.get("statistics", F.lit(i)) for i in range(STATISTICS)]
    moments = rows.agg(*[F.avg(x) for x in each], *[F.stddev_pop(x) for x in each]).first()
    random = np.random.default_rng(seed)
    directions, phases = random.normal(size=(STATISTICS, features)) / width, random.uniform(0, 2 * np.pi, features)
    if moments[0] is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), directions, phases)
    scale = np.array(moments[STATISTICS:])
    model = QualityModel(np.array(moments[:STATISTICS]), np.where(scale > 1e-9, scale, 1.0), directions, phases)

    def partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(features + 1)), _lists(total)], ["equation", "terms"])

    def add_up(equation: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"equation": equation["equation"][:1], "terms": [np.sum(np.stack(equation["terms"]), axis=0)]})

    schema = "equation long, terms array<double>"
    sums = rows.where("NOT calibrates").select("statistics", F.col("label").cast("double")).mapInArrow(partition_sums, schema)
    equations = sums.groupBy("equation").applyInPandas(add_up, schema).toPandas().sort_values("equation")
    terms = np.stack(equations["terms"])
    count = max(terms[-1, features], 1.0)
    model.weights = np.linalg.solve(terms[:, :-1] / count + ridge * np.eye(features + 1), terms[:, -1] / count)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.clip(model.raw(_matrix(batch.column(0))), -0.5, 1.5)
            yield pa.RecordBatch.from_arrays([pa.array((values * BINS).round().astype(np.int64)), batch.column(1)], ["bin", "label"])

    held = rows.where("calibrates").select("statistics", F.col("label").cast("double")).mapInArrow(binned, "bin long, label double")
    bins = held.groupBy("bin").agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("bin")
    if len(bins):
        model.edges, model.levels = bins["bin"].to_numpy() / BINS, isotonic(bins["share"].to_numpy(), bins["n"].to_numpy())
    else:
        model.edges, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """(id, score) for each row of statistics."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["id", "score"])

    return statistics.select("id", "statistics").mapInArrow(scored, f"id {statistics.schema['id'].dataType.simpleString()}, score double")
