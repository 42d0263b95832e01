"""Exact deduplication of texts against a persistent index of digests.

The index is a Parquet table with one row for each distinct text ever seen: the digest of the
text and the id of the document that keeps it.  It is bucketed and sorted by digest, so a new
delivery is compared with it by a sort-merge anti-join that shuffles only the delivery.  Texts
themselves are never shuffled.

Two texts are equal when they are identical after each run of white space becomes one space; a
null text counts as empty.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import run_folder

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of white space made one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


class DigestIndex:
    """Digests of every text kept so far, in ``folder``.

    Opening the same folder again, in this or a later session, continues the index.  It keeps the
    number of ``buckets`` it was created with (64 unless given), which is stored beside it; asking
    for another one is an error.  Choose it so that a bucket of the final index fits a task (about
    40 bytes a text).
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        folder = folder.rstrip("/")
        try:
            known = spark.read.schema("buckets int").parquet(f"{folder}_buckets").first()["buckets"]
        except AnalysisException as error:  # a new index
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            known = buckets or 64
            spark.range(1).selectExpr(f"{known} AS buckets").coalesce(1).write.parquet(f"{folder}_buckets")
        if buckets not in (None, known):
            raise ValueError(f"the index in {folder} has {known} buckets, not {buckets}")
        self.spark, self.buckets = spark, known
        self.name = "text_digests_" + hashlib.md5(folder.encode()).hexdigest()
        location = folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {known} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, groups: DataFrame) -> None:
        """Add (digest, keep_id) rows whose digests the index lacks."""
        new = groups.select("digest", "keep_id").join(self.entries(), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for each row of ``docs`` whether its text is new, and add new texts to the index.

    Returns one row for each input row: the id, ``keep_id`` (the document that keeps this text: the
    smallest id of the delivery that brought it first), ``group_size`` (rows of this delivery with
    the text), ``kept`` and ``text_sha256``.  Running a delivery again gives the same answer, since
    a document keeps its own text.  Rows that repeat an id are returned and counted each.  An empty
    table gives an empty result.

    A text that makes up a large part of a delivery is reduced to one row in each task before it is
    shuffled; the join that hands every row its group reads plain tables, so Spark can split it.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    docs.select(F.col(id_col).cast("long").alias("id"), text_digest(F.col(text_col)).alias("digest")).write.parquet(
        f"{folder}/digests"
    )
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).write.parquet(
        f"{folder}/groups"
    )
    groups = spark.read.parquet(f"{folder}/groups")
    index.append(groups)
    groups.drop("keep_id").join(index.entries(), "digest").write.parquet(f"{folder}/decided")
    decided = spark.read.parquet(f"{folder}/decided")
    return digests.join(decided, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
