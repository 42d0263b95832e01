"""Group spelling variants: rare words one edit away from a much more common one.

Two words are near if inserting, deleting or replacing one code point turns one into the other.  That holds
exactly if the lengths of their common prefix and common suffix reach the longer length less one.  So one of the
two covers about half of the word, and words that share such a half are brought together.  There, matrices of
code points, padded to equal length, are compared block by block: one pass over the columns gives the prefixes
of all pairs of two blocks, another the suffixes.  Halves that very many words share are cut into parts, and
each pair of parts is a piece of work of its own.  What leaves a task are sums for each word, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import run_folder

LETTERS = "[A-Za-z\\u00C0-\\u00FF]"
#: Words in a block, words in a part of those that share a half, and rows that a task compares at once.
BLOCK = 128
PART = 8192
ROWS = 50_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """(word, n): how often each run of at least ``min_length`` Latin letters occurs, A-Z in lower case."""
    lower = F.translate(F.col(text_col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    return docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each row of ``a`` and each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros((len(a), len(b)), np.int16)
    for x, y in zip(a.T, b.T):
        same &= x[:, None] == y[None, :]
        if not same.any():
            break
        length += same
    return length


def _matrices(words: list[str], size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words and of their reversals, each padded with zeros at the end."""
    room = max(1, int(size.max()))
    codes = np.frombuffer("".join([word.ljust(room, "\0") for word in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.min_scalar_type(int(codes.max()))).reshape(-1, room)
    place = size[:, None] - 1 - np.arange(room)
    return codes, np.where(place >= 0, np.take_along_axis(codes, np.maximum(place, 0), axis=1), codes.dtype.type(0))


def near_pairs(words: list[str], group: np.ndarray, size: np.ndarray, longer: np.ndarray, most: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Pairs of near words within groups, as two rows of places in ``words``.

    Rows are in order of their group.  A group compares words of ``longer`` code points with each other and with
    those one shorter.  Pairs count if their common prefix has ``most`` code points at most and, where ``part``
    isn't negative, if they are of different parts.
    """
    blocks = [slice(i, min(i + BLOCK, len(words))) for i in range(0, len(words), BLOCK)]
    codes = [_matrices(words[block], size[block]) for block in blocks]
    found = [np.zeros((2, 0), np.int64)]
    for i, a in enumerate(blocks):
        for j, b in enumerate(blocks[i:], i):
            if group[b][0] != group[a][-1] and i != j:
                break
            prefix = _shared(codes[i][0], codes[j][0])
            near = prefix + _shared(codes[i][1], codes[j][1]) >= longer[a][:, None] - 1
            near &= (group[a][:, None] == group[b]) & (np.maximum(size[a][:, None], size[b]) == longer[a][:, None])
            near &= (prefix <= most[a][:, None]) & ((part[a][:, None] < 0) | (part[a][:, None] != part[b]))
            found.append(np.argwhere(np.triu(near, 1) if i == j else near).T + [[a.start], [b.start]])
    return np.concatenate(found, axis=1)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word: how many, and the commonest, of those met in the groups of this task."""

    def sums(table: pa.Table) -> pa.RecordBatch:
        words = table["word"].to_pylist()
        n, size, longer, most, part = (table[c].to_numpy() for c in ("n", "size", "longer", "most", "part"))
        a, b = near_pairs(words, table["group"].to_numpy(), size, longer, most, part)
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        # Commonest near word first; equally common ones in order of their code points.
        rank = np.argsort(np.argsort(np.array(words, object), kind="stable"))
        order = np.lexsort((rank[b], -n[b], rank[a]))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.append(True, rank[a][1:] != rank[a][:-1])) if len(a) else a
        column = table["word"].combine_chunks()
        return pa.RecordBatch.from_arrays([
            column.take(pa.array(a[first])), pa.array(np.diff(np.append(first, len(a)))), pa.array(n[b[first]]), column.take(pa.array(b[first]))],
            ["word", "n_near", "near_n", "near"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) < ROWS:
            continue
        table = pa.Table.from_batches(waiting)
        whole = pc.index(table["group"], table["group"][-1]).as_py()
        if whole:
            yield sums(table.slice(0, whole))
        waiting = table.slice(whole).combine_chunks().to_batches()
    if waiting:
        yield sums(pa.Table.from_batches(waiting))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead each of the (word, n) to its usual form.

    Returns (word, n, n_near, form, form_n, root): the number of near words, the commonest of them (the first in
    order of code points if equal) if it is at least ``ratio`` (2 or more) times as common as the word, else null,
    and the word that forms lead to in the end, or the word itself.  Words must be distinct; null is left out.
    """
    spark = words.sparkSession
    folder = run_folder(spark, "spelling")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(words.where("word IS NOT NULL").select("word", "n"), "words")
    size = F.char_length("word")
    # A pair needs longer - 1 shared code points: the prefix has half of them, or the suffix more than the rest.
    rows = words.select("word", "n", size.alias("size"), F.explode(F.array(size, size + 1)).alias("longer"))
    start = F.expr("longer div 2")
    by_start = F.struct(F.lit(2**31 - 1).alias("most"), F.left("word", start).alias("half"))
    by_end = F.struct((start - 1).cast("int").alias("most"), F.right("word", F.col("longer") - start).alias("half"))
    rows = rows.select("*", F.explode(F.array(by_start, by_end)).alias("key")).select(
        "word", "n", "size", "longer", "key.most", F.xxhash64("longer", "key.most", "key.half").alias("group"))
    large = rows.groupBy("group").count().where(F.col("count") > PART).select("group", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("i"), F.greatest("part", other).alias("j")))
    rows = rows.join(large, "group", "left").withColumn("part", own)
    rows = rows.select("word", "n", "size", "longer", "most", "group", "part", F.explode_outer(pairs).alias("pair"))
    rows = rows.withColumn("group", F.when(F.col("part").isNull(), F.col("group")).otherwise(F.xxhash64("group", "pair")))
    rows = rows.withColumn("part", F.when(F.col("pair.i") < F.col("pair.j"), F.col("part")).otherwise(-1)).drop("pair")
    sums = rows.repartition("group").sortWithinPartitions("group").mapInArrow(_compared, "word string, n_near long, near_n long, near string")
    best = sums.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = written(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "found")

    # Each form is ratio times as common as the last, so the commonest word bounds the steps; each round doubles them.
    most, steps = found.agg(F.max("n")).first()[0] or 1, 0
    while ratio ** steps < most:
        steps += 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for step in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), f"roots-{step}")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
