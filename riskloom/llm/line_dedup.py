"""Removal of lines that many documents repeat.

Only hashes travel: each line becomes a 128-bit hash with its document and position.  The hashes
are range-partitioned with documents as a secondary key, so that a line found everywhere is spread
over many tasks, and each task streams over its sorted rows to find the first occurrence of a line
in each document.  What comes back for a document is a compressed bitmap of lines to drop, which
is then applied to the text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_BITS = 64


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes lines equal: white space stripped at both ends, A-Z in lower case, other letters as they are."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
    )


def repeated_line_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark the lines found in at least ``min_documents`` documents.

    Returns (id, ``drops``) for the documents that lose lines.  ``drops`` is a compressed bitmap: an
    array of (word, bits), where bit b of word w stands for line 64 * w + b; words without a bit
    set are left out.  With ``keep_first`` the first occurrence of a line, by document id and
    position, stays.  Lines without any visible character are never marked.  Rows that share an id
    count as one document, and so do rows without one, which never lose lines.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-dedup")
    keys = F.transform(lines_of(F.col(text_col)), line_key)
    hashes = F.transform(keys, lambda k: F.when(k != "", F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))
    docs.select(F.col(id_col).alias("doc"), F.posexplode(hashes).alias("pos", "h")).where("h IS NOT NULL").select(
        "doc", "pos", "h.a", "h.b"
    ).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    in_document = Window.partitionBy("a", "b", "doc").orderBy("pos")
    firsts = lines.repartitionByRange("a", "b", "doc").withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
    firsts.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc", "pos")).alias("first")
    ).where(F.col("documents") >= min_documents).write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    dropped = lines.join(repeated, ["a", "b"])
    if keep_first:
        dropped = dropped.where(~F.struct("doc", "pos").eqNullSafe(F.col("first")))
    words = dropped.groupBy("doc", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word")).agg(
        F.expr(f"bit_or(shiftleft(1L, pos % {WORD_BITS}))").alias("bits")
    )
    return words.groupBy(F.col("doc").alias(id_col)).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("drops"))


def drop_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply the bitmaps: ``docs`` with the marked lines gone from the text.

    Adds ``n_lines`` (before dropping) and ``n_dropped``.  A document without a bitmap keeps its
    text; one that loses every line gets an empty text.
    """
    def with_gap(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get("drops", i - 1)["word"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    def stays(_line: Column, i: Column) -> Column:
        return F.coalesce(F.getbit(F.get("_words", F.shiftright(i, 6)), i % WORD_BITS), F.lit(0)) == 0

    marks = bitmaps.select(F.col(id_col).alias("_marked_id"), F.flatten(F.transform("drops", with_gap)).alias("_words"))
    joined = docs.join(marks.hint("shuffle_hash"), docs[id_col] == F.col("_marked_id"), "left")
    joined = joined.withColumn("_lines", lines_of(F.col(text_col)))
    joined = joined.withColumn("_kept", F.when(F.col("_words").isNull(), F.col("_lines")).otherwise(F.filter("_lines", stays)))
    return joined.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long"),
        text_col: F.array_join("_kept", "\n"),
    }).drop("_kept", "_lines", "_words", "_marked_id")
