"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of (a, b) links with the smallest node it is connected to.

    Returns (node, component) for every node that has a link to another.  In each step every node
    first hands its larger neighbours, then its smaller ones, to the smallest of them; the number of
    steps grows with the logarithm of the longest path.  Each step is written to the shared folder, so
    a lost executor costs one step at most, and the joins read plain tables, which lets Spark split
    the neighbours of a node that has very many.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before, step = None, 0
    while (now := state(edges)) != before:
        before, step = now, step + 1
        both = edges.union(edges.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), f"{step}-all")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = written(larger.where("a <> b").distinct(), f"{step}-larger")
        least = written(edges.groupBy("a").agg(F.min("b").alias("least")), f"{step}-smaller")
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges = written(smaller.where("a <> b").distinct(), f"{step}-both")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", "node"))
