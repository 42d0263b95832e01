"""Exact nearest vectors by inner product, with a cover tree over queries and data together.

A tree of balls, each level half as wide as the one above, is built from a bounded sample of the
vectors.  Every vector, query or not, then goes to the leaf whose centre is nearest on the way down,
and the balls' radii are measured over all of them.  The search walks pairs of nodes, one for queries
and one for data: a pair is dropped when even the best score its balls allow is below the worst k-th
score that its queries already have.  First scores come from each query's own leaf.  What remains is
scored in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import run_folder

#: Vectors from which the tree's centres are taken; the tree then indexes all vectors.
TREE_SAMPLE = 4096
MAX_LEAVES = 128
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 4096
EXACT = 2.0**53
#: Sorts after every negated score.
LAST = 2**62


@dataclass
class Node:
    """A ball around ``centre`` that covers every vector below it, once ``radius`` is measured."""

    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1
    radius: float = 0.0


def build_tree(sample: np.ndarray, max_leaves: int = MAX_LEAVES) -> tuple[Node, list[Node]]:
    """A cover tree of at most ``max_leaves`` leaves; returns the root and the leaves."""
    root = Node(sample[0])
    width = float(np.linalg.norm(sample - sample[0], axis=1).max())
    level = [(root, np.arange(len(sample)))]
    count = 1
    while width > 1e-9 and count < max_leaves:
        width /= 2
        below, grown = [], 0
        for node, rows in level:
            centres, nearest = [], np.full(len(rows), np.inf)
            while nearest.max() > width and len(centres) <= max_leaves:
                centre = sample[rows[0 if not centres else int(nearest.argmax())]]
                centres.append(centre)
                nearest = np.minimum(nearest, np.linalg.norm(sample[rows] - centre, axis=1))
            owner = np.argmin([np.linalg.norm(sample[rows] - c, axis=1) for c in centres], axis=0)
            below.append((node, centres, [rows[owner == i] for i in range(len(centres))]))
            grown += len(centres)
        if grown > max_leaves:
            break
        level = []
        for node, centres, parts in below:
            node.children = [Node(c) for c in centres]
            level += [(child, part) for child, part in zip(node.children, parts) if len(part)]
            node.children = [child for child, part in zip(node.children, parts) if len(part)]
        count = len(level)
    leaves = [node for node, _ in level]
    if len(leaves) == 1 and len(sample) > 1:  # too many directions for half-wide balls: one level of spread centres
        nearest, centres = np.full(len(sample), np.inf), []
        while len(centres) < max_leaves and nearest.max() > 1e-9:
            centres.append(sample[0 if not centres else int(nearest.argmax())])
            nearest = np.minimum(nearest, np.linalg.norm(sample - centres[-1], axis=1))
        root.children = leaves = [Node(c) for c in centres]
    for i, leaf in enumerate(leaves):
        leaf.leaf = i
    return root, leaves


def descend(node: Node, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector."""
    if not node.children:
        return np.full(len(vectors), node.leaf)
    distances = np.stack([np.linalg.norm(vectors - c.centre, axis=1) for c in node.children])
    owner, out = distances.argmin(axis=0), np.empty(len(vectors), np.int64)
    for i, child in enumerate(node.children):
        if (mine := owner == i).any():
            out[mine] = descend(child, vectors[mine])
    return out


def _measure(node: Node) -> list[Node]:
    """Set the radii of inner nodes from their leaves' radii; returns the leaves below."""
    if not node.children:
        return [node]
    below = [leaf for child in node.children for leaf in _measure(child)]
    node.radius = max(float(np.linalg.norm(node.centre - leaf.centre)) + leaf.radius for leaf in below)
    return below


def surviving_pairs(root: Node, worst: dict[int, float], filled: set[int]) -> list[tuple[int, int]]:
    """(query leaf, data leaf) pairs that may hold a better score than the worst k-th one of the queries.

    ``worst`` has the leaves with queries, ``filled`` those with data.
    """
    below: dict[int, list[int]] = {}

    def index(node: Node) -> list[int]:
        below[id(node)] = [node.leaf] if not node.children else [x for c in node.children for x in index(c)]
        return below[id(node)]

    index(root)
    pairs, stack = [], [(root, root)]
    while stack:
        q, d = stack.pop()
        floors = [worst[x] for x in below[id(q)] if x in worst]
        if not floors or not filled.intersection(below[id(d)]):
            continue
        best = (q.centre @ d.centre + q.radius * np.linalg.norm(d.centre) + d.radius * np.linalg.norm(q.centre) + q.radius * d.radius)
        if best * (1 + 1e-9) + 1e-6 < min(floors):
            continue
        if not q.children and not d.children:
            pairs.append((q.leaf, d.leaf))
        elif q.children and (not d.children or q.radius >= d.radius):
            stack += [(c, d) for c in q.children]
        else:
            stack += [(q, c) for c in d.children]
    return pairs


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds, itself left out.

    Components become floor(scale * x), so scores are whole numbers.  Returns (query_id, rank, id, score);
    ties go to the smaller id, and a query has fewer rows only if there are fewer vectors.  Repeated rows of a
    query ask once, and none of them is its neighbour; if their vectors differ, the smallest asks.  Vectors that
    are null, empty, without an id or hold a null or non-finite component take no part.  Shorter vectors are filled up
    with zeros.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0) & F.col(id_col).isNotNull()
    points = written(vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), whole.alias("v")), "points")
    width, largest = points.agg(F.max(F.size("v")), F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()
    result = "query_id long, rank int, id long, score long"
    if width is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    number = np.float64 if width * largest**2 < EXACT else np.int64
    padded = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    sample = points.orderBy(F.xxhash64("id"), "id").limit(TREE_SAMPLE).select(padded.alias("v")).toPandas()
    root, leaves = build_tree(np.stack(sample["v"]))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = np.stack([leaf.centre for leaf in leaves])
        for batch in batches:
            v = _vectors(batch.column(2))
            leaf = descend(root, v)
            away = np.linalg.norm(v - centres[leaf], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(away)], ["id", "asks", "v", "leaf", "away"])

    placed_schema = "id long, asks boolean, v array<double>, leaf long, away double"
    tree = written(points.select("id", "asks", padded.alias("v")).mapInArrow(placed, placed_schema), "tree")
    sizes = {r["leaf"]: r for r in tree.groupBy("leaf").agg(
        F.max("away").alias("radius"), F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("queries")).collect()}
    for leaf in leaves:
        leaf.radius = sizes[leaf.leaf]["radius"] if leaf.leaf in sizes else 0.0
    _measure(root)
    queries = written(tree.where("asks").groupBy("id").agg(F.min(F.struct("v", "leaf")).alias("first")).select("id", "first.*"), "queries")
    query_blocks = 1 + sum(r["queries"] for r in sizes.values()) // QUERY_BLOCK_ROWS
    data_blocks = spark.createDataFrame([(leaf, 1 + r["n"] // BLOCK_ROWS) for leaf, r in sizes.items()], "leaf long, blocks long")

    def best(key: tuple, queries: pa.Table, data: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if queries.num_rows and data.num_rows:
            data = data.sort_by("id")
            ids, d = data["id"].to_numpy(), _vectors(data["v"].combine_chunks()).astype(number)
            asked, q = queries["id"].to_numpy(), _vectors(queries["v"].combine_chunks()).astype(number)
            for at in range(0, len(q), 256):
                scores = q[at:at + 256] @ d.T
                own = asked[at:at + 256][:, None] == ids
                # However often the query's own row is repeated, its copies come last and take no other row's place.
                order = np.argsort(np.where(own, np.array(LAST, number), -scores), axis=1, kind="stable")[:, :k]
                rows = np.arange(len(order))[:, None]
                mine = ~own[rows, order]
                for into, values in zip(out, (np.broadcast_to(asked[at:at + 256][:, None], order.shape), ids[order], scores[rows, order])):
                    into.append(values[mine].astype(np.int64))
        return pa.table([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out], ["query_id", "id", "score"])

    def scored(pairs: list[tuple[int, int]], name: str) -> DataFrame:
        """Score the queries of one leaf with the data of another, for each pair of leaves."""
        wanted = spark.createDataFrame(pairs, "query_leaf long, leaf long").join(F.broadcast(data_blocks), "leaf")
        every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
        asking = spark.read.parquet(f"{folder}/queries").select("id", "v", F.col("leaf").alias("query_leaf")).join(F.broadcast(wanted), "query_leaf").select(
            "id", "v", "leaf", every_block, F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("part"))
        every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("part")
        data = spark.read.parquet(f"{folder}/tree").join(F.broadcast(wanted.select("leaf", "blocks").distinct()), "leaf").select(
            "id", "v", "leaf", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"), every_part)
        keys = ["leaf", "block", "part"]
        # Queries from several leaves may meet the same block; they are scored together.
        return written(asking.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(
            best, "query_id long, id long, score long"), name)

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    own = scored([(leaf, leaf) for leaf in sizes], "own").withColumn("rank", ranked).where(F.col("rank") <= k)
    kth = own.where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    worst = {r["leaf"]: r["worst"] for r in queries.join(kth, "id", "left").groupBy("leaf").agg(
        F.min(F.coalesce(F.col("score").cast("double"), F.lit(float("-inf")))).alias("worst")).collect()}
    pairs = [(q, d) for q, d in surviving_pairs(root, worst, set(sizes)) if q != d]
    found = own.drop("rank")
    if pairs:
        found = found.union(scored(pairs, "others"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
