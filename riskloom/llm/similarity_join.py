"""Link documents whose word shingles overlap, and group what is linked.

Two texts are linked when the Jaccard similarity of their shingle sets is at least 0.75.  The join is
exact and treats sets by size:

* Small sets list all their subsets of the size that a partner must share.  The boundary is the size at
  which the keys listed and the comparisons expected cost least, by the corpus's set sizes and shingle
  counts.  No set lists more than ``MAX_SUBSETS`` subsets.
* Of a large set, only the rarest quarter of the shingles is looked up in inverted lists: two similar
  sets always share one of those.  Rarity comes from a fixed-size table of counts, so that passages
  found everywhere are looked up last.

Sets that meet in a list are compared in groups around the list's first set, the head.  Within a group
the search follows links from set to set and compares only with sets that nothing has reached yet.  It
reports one link for each set it reaches instead of all pairs.  Large groups are cut into blocks, each
searched together with the head, so no task ever holds a whole group.  Only sets that this leaves apart
from the head are then compared with the other blocks: a group of near copies costs as much as it has
sets, however large it is.  Equal sets are joined once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.words import mix, shingles, text_blocks
from riskloom.session import run_folder

WIDTH = 5
MAX_SUBSETS = 512
COUNTERS = 1 << 18
PIECES = 64
LIST_ENTRIES = 1_000_000
BLOCK_SETS = 128
BLOCK_SHINGLES = 1_000_000
_U64 = np.uint64


def needed_overlap(n: int, m: int) -> int:
    """Shingles that sets of n and m must share for a similarity of 0.75 (3/7 of both sizes)."""
    return -(-3 * (n + m) // 7)


def partner_sizes(n: int) -> range:
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def subset_sizes(n: int, boundary: int) -> set[int]:
    """Sizes of the subsets that a set of n lists to meet partners when one of both is small."""
    return {needed_overlap(n, m) for m in partner_sizes(n) if 0 < min(n, m) <= boundary}


def small_set_boundary(sets_of_size: dict[int, int], counts: np.ndarray) -> int:
    """The boundary between small and large sets that costs least.

    ``sets_of_size`` has the number of sets by size, ``counts`` how many sets hold each shingle.  A key costs
    one entry.  A shingle's list also costs a comparison with each set in it; how long the lists of a set's
    rarest shingles are is read off the counts, as if the set had drawn its shingles at random.
    """
    ordered = np.sort(counts[counts > 0])
    share = np.cumsum(ordered) / max(1, ordered.sum())

    def cost(n: int, boundary: int) -> float:
        keys = sum(comb(n, k) for k in subset_sizes(n, boundary)) if 3 * n <= 4 * boundary else 0
        if n > boundary:
            looked_up = n - -(-3 * n // 4) + 1
            lengths = ordered[np.searchsorted(share, np.arange(1, looked_up + 1) / (n + 1))]
            keys += looked_up + n * float((lengths - 1).sum())
        return keys

    costs: list[float] = []
    while all(sum(comb(n, k) for k in subset_sizes(n, len(costs))) <= MAX_SUBSETS for n in range(1, 4 * len(costs) // 3 + 1)):
        costs.append(sum(number * cost(n, len(costs)) for n, number in sets_of_size.items()))
    return int(np.argmin(costs))


def keys_of(ranked: np.ndarray, boundary: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys by which a set, rarest shingle first, meets every set that is similar to it.

    Returns the keys and, for each, the largest partner it can lead to.  Where two similar sets share
    their first shingle, all that they share lies at or behind it, so a late position leaves room for
    small partners only.
    """
    n = len(ranked)
    keys, reach = [np.zeros(0, _U64)], [np.zeros(0, np.int64)]
    if n > boundary:
        keys.append(ranked[:n - -(-3 * n // 4) + 1])
        reach.append(7 * (n - np.arange(len(keys[-1]))) // 3 - n)
    if 3 * n <= 4 * boundary:
        ordered = np.sort(ranked)
        for k in subset_sizes(n, boundary):
            keys.append(mix(np.array([np.sum(mix(np.array(s))) for s in combinations(ordered, k)], _U64) + _U64(k)))
            reach.append(np.full(len(keys[-1]), 4 * n // 3))
    return np.concatenate(keys), np.concatenate(reach)


def _set_id(shingle_set: np.ndarray) -> int:
    return int(mix(np.sum(mix(shingle_set ^ _U64(0x5BD1E995)), keepdims=True) + _U64(len(shingle_set))).view(np.int64)[0])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of each text's set, then this partition's shingle counts in pieces."""
    names = ["id", "n", "set_id", "piece", "counts"]
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        sizes, ids = [], []
        for _, data, offsets in text_blocks(batch.column(1)):
            sets = list(shingles(data, offsets, WIDTH))
            sizes += [len(s) for s in sets]
            ids += [_set_id(s) for s in sets]
            counts += np.bincount((np.concatenate(sets) % _U64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        nothing = pa.nulls(len(sizes))
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), nothing.cast(pa.int32()), nothing.cast(pa.binary())], names)
    if counts.any():
        pieces = [c.astype(np.uint32).tobytes() for c in np.split(counts, PIECES)]
        nothing = pa.nulls(PIECES, pa.int64())
        yield pa.RecordBatch.from_arrays([nothing, nothing, nothing, pa.array(range(PIECES), pa.int32()), pa.array(pieces)], names)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            part = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64)
            totals[piece] = totals.get(piece, 0) + part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["piece", "counts"])


def reached_links(ids: np.ndarray, sets: list[np.ndarray], seeds: np.ndarray) -> list[tuple[int, int]]:
    """One (seed, set) link for each set that can be reached from a seed through similar sets.

    ``seeds`` are positions, searched in this order; one that an earlier seed reaches starts no search.
    """
    sizes = np.array([len(s) for s in sets])
    universe, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(inverse, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(universe), bool)
    left = np.ones(len(sets), bool)
    links = []
    for seed in seeds:
        if not left[seed]:
            continue
        left[seed] = False
        queue = [seed]
        while queue and left.any():
            at = queue.pop()
            near = np.flatnonzero(left & (4 * np.minimum(sizes, sizes[at]) >= 3 * np.maximum(sizes, sizes[at])))
            if not len(near):
                continue
            marked[parts[at]] = True
            starts = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
            shared = np.add.reduceat(marked[np.concatenate([parts[i] for i in near])].astype(np.int64), starts)
            marked[parts[at]] = False
            found = near[7 * shared >= 3 * (sizes[near] + sizes[at])]
            left[found] = False
            queue += found.tolist()
            links += [(int(ids[seed]), int(ids[i])) for i in found]
    return links


def _group_sets(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Ids, sets and positions of the marked sets of a group's block, each set once."""
    ids, where = np.unique(table["id"].to_numpy(), return_index=True)
    sets = [np.frombuffer(table["shingles"][int(i)].as_buffer(), _U64) for i in where]
    return ids, sets, np.flatnonzero(table["marked"].to_numpy()[where])


def _links_around_head(table: pa.Table) -> pa.Table:
    """Links within a block that has its group's head marked; sets apart from the head come with a link to themselves."""
    ids, sets, head = _group_sets(table)
    links = reached_links(ids, sets, np.append(head, np.delete(np.arange(len(ids)), head)))
    links = np.array(links, np.int64).reshape(-1, 2)
    lone = np.setdiff1d(ids, np.append(links[:, 1], ids[head]))
    a, b = np.append(links[:, 0], lone), np.append(links[:, 1], lone)
    around = np.full(len(a), table["around"][0].as_py(), np.int64)
    return pa.table({"around": around, "a": a, "b": b, "apart": ~np.isin(a, ids[head])})


def _links_of_apart(table: pa.Table) -> pa.Table:
    """Links of the marked sets of two blocks; the others are linked with each other already."""
    links = np.array(reached_links(*_group_sets(table)), np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts that are linked directly or through others.

    Returns one row for each input row: the id, ``n_shingles`` and ``component_id``, the smallest id in
    its group.  A text without words, or null, is linked with nothing.  One with fewer than five words
    has its whole word sequence as its only shingle.  Ids must be whole numbers.  A row without an id belongs to
    the group of the documents that have its shingles, or to none (null), and links no others.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "similar")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = written(texts.mapInArrow(_described, "id long, n long, set_id long, piece int, counts binary"), "described")
    sets = described.where("n IS NOT NULL").select("id", "n", "set_id")
    distinct = written(sets.where("n > 0").groupBy("set_id").agg(F.min("id").alias("first"), F.first("n").alias("n")), "distinct")
    total = distinct.agg(F.sum("n")).first()[0]
    if total is None:
        return sets.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    pieces = described.where("piece IS NOT NULL").select("piece", "counts").repartition(PIECES, "piece").mapInArrow(_added, "piece int, counts binary")
    # The table of counts has a fixed size of 2 MB.
    counts = spark.sparkContext.broadcast(np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(pieces.collect())]))
    buckets = 1 + total // (4 * LIST_ENTRIES)
    few = distinct.where(F.col("n") <= MAX_SUBSETS).groupBy("n").count()
    boundary = small_set_boundary({r["n"]: r["count"] for r in few.collect()}, counts.value)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keys of each distinct set of a batch, packed by bucket: one row for each bucket.

        ``sizes`` holds the set's size in the upper half and the key's reach in the lower.
        """
        for batch in batches:
            packed, seen = [], set()
            for _, data, offsets in text_blocks(batch.column(0)):
                for s in shingles(data, offsets, WIDTH):
                    if len(s) and (name := _set_id(s)) not in seen:
                        seen.add(name)
                        rank = counts.value[(s % _U64(COUNTERS)).astype(np.int64)].astype(_U64)
                        order = np.argsort((np.minimum(rank, _U64(2**32 - 1)) << _U64(32)) | (s >> _U64(32)), kind="stable")
                        keys, reach = keys_of(s[order], boundary)
                        sizes = (_U64(len(s)) << _U64(32)) | reach.astype(_U64)
                        packed.append(np.stack([keys, np.full(len(keys), name, np.int64).view(_U64), sizes]))
            if packed:
                rows = np.concatenate(packed, axis=1)
                bucket = (mix(rows[0]) % _U64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                parts = [np.ascontiguousarray(p) for p in np.split(rows[:, order], starts[1:], axis=1)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(names), pa.array([p[0].tobytes() for p in parts]), pa.array([p[1].tobytes() for p in parts]),
                    pa.array([p[2].tobytes() for p in parts])], ["bucket", "keys", "sets", "sizes"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets that share a key with one of a fitting size, with the first set of that key's list."""
        columns: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for column, kind, into in zip(batch.columns[1:], (_U64, np.int64, np.int64), columns):
                into += [np.frombuffer(value.as_buffer(), kind) for value in column]
        if not columns[0]:
            return
        keys, names, sizes = (np.concatenate(c) for c in columns)
        order = np.lexsort((names, sizes, keys))
        keys, names, sizes = keys[order], names[order], sizes[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (names[1:] != names[:-1])
        keys, names, sizes, reach = keys[fresh], names[fresh], sizes[fresh] >> 32, sizes[fresh] & (2**32 - 1)
        heads = np.append(True, keys[1:] != keys[:-1])
        lists = np.cumsum(heads) - 1
        possible = reach >= sizes[heads][lists]
        lists, names, sizes, reach = lists[possible], names[possible], sizes[possible], reach[possible]
        if not len(lists):
            return
        # Lists are in order of size; where no smaller set reaches the next one, a new list starts.
        furthest = np.maximum.accumulate((lists << 32) | reach)
        follows = np.zeros(len(lists), bool)
        follows[1:] = furthest[:-1] >= ((lists[1:] << 32) | sizes[1:])
        starts = np.flatnonzero(~follows)
        first = np.repeat(np.minimum.reduceat(names, starts), np.diff(np.append(starts, len(lists))))
        shares = follows | np.append(follows[1:], False)
        pairs = np.unique(np.stack([first[shares], names[shares]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["around", "set_id"])

    packed = texts.select("text").mapInArrow(entries, "bucket long, keys binary, sets binary, sizes binary")
    members = written(packed.repartition(buckets, "bucket").mapInArrow(met, "around long, set_id long").distinct(), "members")

    weights = members.join(distinct, "set_id")

    def blocks_of(part: Column) -> Column:
        """Blocks that hold the rows of a group for which ``part`` is true."""
        number, size = F.count_if(part), F.sum(F.when(part, F.col("n")).otherwise(0))
        return F.greatest(F.ceil(number / BLOCK_SETS), F.ceil(size / BLOCK_SHINGLES)).cast("int")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                part = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([s.tobytes() for s in shingles(data, offsets, WIDTH)], pa.binary())],
                    ["id", "tasks", "shingles"])

    def dealt(wanted: DataFrame, texts: DataFrame) -> DataFrame:
        """Shingles of the sets for each task: from (id, tasks) to (id, shingles, around, i, j, marked)."""
        wanted = wanted.select("id", F.explode("tasks").alias("task")).groupBy("id").agg(F.collect_list("task").alias("tasks"))
        found = texts.join(wanted.hint("shuffle_hash"), "id").select("id", "text", "tasks").mapInArrow(
            with_sets, "id long, tasks array<struct<around: long, i: int, j: int, marked: boolean>>, shingles binary")
        return found.select("id", "shingles", F.explode("tasks").alias("task")).select("id", "shingles", "task.*")

    def task(i: Column, j: Column, marked: Column) -> Column:
        return F.struct("around", i.cast("int").alias("i"), j.cast("int").alias("j"), marked.alias("marked"))

    def place(blocks: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(blocks))

    blocks = written(weights.groupBy("around").agg(blocks_of(F.lit(True)).alias("blocks")), "blocks")
    is_head = F.col("set_id") == F.col("around")
    every_block = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: task(b, b, F.lit(True)))
    own_block = F.array(task(place("blocks"), place("blocks"), F.lit(False)))
    around_heads = dealt(weights.join(blocks, "around").select(
        F.col("first").alias("id"), F.when(is_head, every_block).otherwise(own_block).alias("tasks")), texts)
    near_heads = written(around_heads.groupBy("around", "i", "j").applyInArrow(
        _links_around_head, "around long, a long, b long, apart boolean"), "near-heads")
    links = near_heads.select("a", "b")

    apart = near_heads.where("apart").join(blocks.where("blocks > 1"), "around").select("around", F.explode(F.array("a", "b")).alias("first"))
    apart = written(apart.distinct().withColumn("apart", F.lit(True)), "apart")
    if not apart.isEmpty():
        # Blocks of sets apart from the head come first; they meet all blocks, and the others only meet them.
        split = weights.join(apart.select("around").distinct(), "around").join(apart, ["around", "first"], "left").withColumn(
            "apart", F.coalesce("apart", F.lit(False)))
        sizes = split.groupBy("around").agg(blocks_of(F.col("apart")).alias("parts"), blocks_of(~F.col("apart")).alias("rest"))
        own = F.when(F.col("apart"), place("parts")).otherwise(F.col("parts") + place("rest"))
        last = F.col("parts") - 1 + F.when(F.col("apart"), F.col("rest")).otherwise(0)
        met_blocks = F.transform(F.sequence(F.lit(0), last), lambda b: task(F.least("own", b), F.greatest("own", b), F.col("apart")))
        wanted = split.join(sizes, "around").withColumn("own", own).select(F.col("first").alias("id"), met_blocks.alias("tasks"))
        # Few texts are in such groups; as a stored table, their ids let Spark leave the others out before the shuffle.
        pairs = dealt(wanted, texts.join(written(wanted.select("id").distinct(), "wanted"), "id", "left_semi"))
        links = links.union(pairs.groupBy("around", "i", "j").applyInArrow(_links_of_apart, "a long, b long"))
    components = connected_components(links)
    labels = written(distinct.join(components, distinct["first"] == components["node"], "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id")), "labels")
    return sets.join(labels, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
